-- uses: valid_deliveries
WITH all_rows AS (
    SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
           count(*) - count(DISTINCT (ticker, trade_date, fetched_at)) AS n_repeated
    FROM raw_bars GROUP BY ALL),
valid_rows AS (
    SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_valid,
           count(*) FILTER (CAST(fetched_at AS DATE) > trade_date + 3) AS n_late
    FROM valid_deliveries GROUP BY ALL)
SELECT hour_start, n_rows, n_rows - coalesce(n_valid, 0) AS n_invalid, coalesce(n_late, 0) AS n_late, n_tickers,
       n_repeated
FROM all_rows LEFT JOIN valid_rows USING (hour_start)
