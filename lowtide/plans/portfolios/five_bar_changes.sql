-- uses: clean_bars
SELECT ticker, trade_date, lag(close_price, 4) OVER (PARTITION BY ticker ORDER BY trade_date) AS start_price,
       close_price AS end_price, (end_price - start_price) / nullif(start_price, 0) * 100 AS change_pct
FROM clean_bars
