-- uses: clean_bars, numbered_sessions
SELECT b.* EXCLUDE (fetched_at), session_no FROM clean_bars b JOIN numbered_sessions ON session_date = trade_date
