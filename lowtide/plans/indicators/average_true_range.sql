-- uses: clean_bars, daily_returns
WITH ranges AS (
    SELECT ticker, trade_date,
           greatest(high_price - low_price, abs(high_price - prev_close), abs(low_price - prev_close)) AS true_range
    FROM clean_bars JOIN daily_returns USING (ticker, trade_date))
SELECT *, list_reduce(list(true_range) OVER so_far, lambda mean, x: mean * 13 / 15 + x * 2 / 15) AS atr_14
FROM ranges
WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date)
