SELECT *, run_date - CAST(isodow(run_date) - 1 AS INTEGER) AS week_start, isodow(run_date) <= 5 AS report_due,
       run_date IN (FROM trading_sessions) AS strategy_due,
       run_date IN (FROM trading_sessions) AND isodow(run_date) = 5 AS weekly_due
FROM (SELECT portfolio_id, run_date, count(DISTINCT started_at) AS n_starts FROM runs GROUP BY ALL)
