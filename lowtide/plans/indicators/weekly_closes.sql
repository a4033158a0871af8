-- uses: clean_bars
WITH weeks AS (
    SELECT ticker, trade_date + CAST((12 - isodow(trade_date)) % 7 AS INTEGER) AS week_end,
           max(trade_date) AS last_date, count(*) AS n_bars, arg_max(close_price, trade_date) AS close_price
    FROM clean_bars GROUP BY ALL)
SELECT *, close_price / nullif(first(close_price) OVER (PARTITION BY ticker ORDER BY week_end), 0) * 100 AS close_index
FROM weeks
