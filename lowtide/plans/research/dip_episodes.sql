-- uses: screened_bars
WITH marked AS (
    SELECT *, count(*) FILTER (NOT is_official) OVER (PARTITION BY ticker ORDER BY trade_date) AS breaks_before
    FROM screened_bars)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_bars,
       arg_min(close_price, trade_date) AS entry_price, min(close_price) AS trough_price,
       first(trade_date ORDER BY close_price, trade_date) AS trough_date, min(drawdown) AS worst_drawdown,
       bool_or(is_latest) AS is_open
FROM marked WHERE is_official GROUP BY ticker, breaks_before
