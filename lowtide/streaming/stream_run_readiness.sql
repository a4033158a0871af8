-- uses: valid_deliveries, listings
WITH per_ticker AS (
    SELECT portfolio_id, run_date, started_at, l.ticker,
           CASE WHEN l.ticker IS NULL THEN NULL WHEN bool_or(fetched_at <= started_at) THEN 'ready'
                WHEN bool_or(fetched_at <= started_at + INTERVAL 24 HOURS) THEN 'just_missed' ELSE 'absent' END AS kind
    FROM runs LEFT JOIN listings l USING (portfolio_id)
    LEFT JOIN valid_deliveries d ON d.ticker = l.ticker AND d.trade_date = run_date
    GROUP BY portfolio_id, run_date, started_at, l.ticker)
SELECT portfolio_id, run_date, started_at, count(ticker) AS n_listed, count(*) FILTER (kind = 'ready') AS n_ready,
       count(*) FILTER (kind = 'just_missed') AS n_just_missed, count(*) FILTER (kind = 'absent') AS n_absent
FROM per_ticker GROUP BY ALL
