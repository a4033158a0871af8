-- uses: rolling_drawdown, wilder_rsi
SELECT ticker, trade_date, close_price, rolling_high_20, drawdown_20 AS drawdown, rsi,
       row_number() OVER in_order AS bar_no,
       lead(trade_date) OVER in_order IS NULL AS is_latest,
       coalesce(bar_no >= 21 AND drawdown <= -0.05 AND rsi <= 55, false) AS on_watchlist,
       coalesce(bar_no >= 21 AND drawdown <= -0.07 AND rsi <= 50, false) AS is_official
FROM rolling_drawdown JOIN wilder_rsi USING (ticker, trade_date)
WINDOW in_order AS (PARTITION BY ticker ORDER BY trade_date)
