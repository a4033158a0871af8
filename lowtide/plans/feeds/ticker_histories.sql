-- uses: clean_bars
SELECT ticker, count(*) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_max(close_price, trade_date) AS last_close
FROM clean_bars GROUP BY ticker
