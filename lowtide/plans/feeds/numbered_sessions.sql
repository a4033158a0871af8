SELECT session_date, CAST(row_number() OVER (ORDER BY session_date) AS INTEGER) AS session_no FROM trading_sessions
