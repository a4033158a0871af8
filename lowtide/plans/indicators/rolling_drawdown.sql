-- uses: clean_bars
SELECT ticker, trade_date, close_price,
       CASE WHEN count(*) OVER last_20 = 20 THEN max(close_price) OVER last_20 END AS rolling_high_20,
       (close_price - rolling_high_20) / nullif(rolling_high_20, 0) AS drawdown_20
FROM clean_bars
WINDOW last_20 AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
