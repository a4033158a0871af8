-- uses: clean_bars
SELECT ticker, trade_date, close_price, lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close,
       close_price / nullif(prev_close, 0) - 1 AS stock_return,
       (prev_close - close_price) / nullif(prev_close, 0) AS daily_pct_drop
FROM clean_bars
