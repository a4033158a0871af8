-- uses: screened_bars
WITH outcomes AS (
    SELECT CAST(date_trunc('month', b.trade_date) AS DATE) AS month_start,
           CASE WHEN b.is_official THEN 'official' WHEN b.on_watchlist THEN 'watch_only' ELSE 'none' END AS signal_kind,
           horizon, l.close_price / b.close_price - 1 AS outcome
    FROM (SELECT *, unnest([5, 10, 20]) AS horizon FROM screened_bars) b
    JOIN screened_bars l ON l.ticker = b.ticker AND l.bar_no = b.bar_no + horizon
    WHERE b.bar_no >= 21 AND b.close_price > 0)
SELECT month_start, signal_kind, horizon, count(*) AS n_bars, avg(outcome) AS mean_return,
       median(outcome) AS median_return, count(*) FILTER (outcome > 0) / count(*) AS win_share
FROM outcomes GROUP BY ALL
