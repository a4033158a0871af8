-- uses: daily_returns
SELECT ticker, trade_date, close_price, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS bar_no,
       greatest(close_price - prev_close, 0) AS gain, greatest(prev_close - close_price, 0) AS loss
FROM daily_returns
