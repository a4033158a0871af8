-- uses: screened_bars
WITH marked AS (
    SELECT *, count(*) FILTER (NOT on_watchlist) OVER (PARTITION BY ticker ORDER BY trade_date) AS breaks_before
    FROM screened_bars),
stays AS (
    SELECT min(trade_date) AS start_date, list_position(list(is_official ORDER BY trade_date), true) - 1 AS wait,
           CASE WHEN wait = 0 THEN 'direct' WHEN wait > 0 THEN 'converted' WHEN bool_or(is_latest) THEN 'pending'
                ELSE 'faded' END AS kind
    FROM marked WHERE on_watchlist GROUP BY ticker, breaks_before)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, count(*) FILTER (kind = 'direct') AS n_direct,
       count(*) FILTER (kind = 'converted') AS n_converted, count(*) FILTER (kind = 'pending') AS n_pending,
       count(*) FILTER (kind = 'faded') AS n_faded, n_converted / nullif(n_converted + n_faded, 0) AS conversion_share,
       avg(wait) FILTER (kind = 'converted') AS mean_bars_to_signal
FROM stays GROUP BY month_start
