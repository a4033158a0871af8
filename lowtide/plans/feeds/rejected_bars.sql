-- uses: clean_bars
WITH checked AS (
    SELECT *,
           CASE WHEN trade_date IS NULL THEN 'trade_date'
                WHEN (isfinite(high_price) AND high_price >= 0) IS NOT TRUE THEN 'high_price'
                WHEN (isfinite(low_price) AND low_price >= 0) IS NOT TRUE THEN 'low_price'
                WHEN (isfinite(close_price) AND close_price >= 0) IS NOT TRUE THEN 'close_price'
                WHEN (isfinite(volume) AND volume >= 0) IS NOT TRUE THEN 'volume' END AS bad_column,
           CASE bad_column WHEN 'high_price' THEN high_price WHEN 'low_price' THEN low_price
                           WHEN 'close_price' THEN close_price WHEN 'volume' THEN volume END AS bad_value
    FROM raw_bars)
SELECT c.ticker, c.trade_date, c.fetched_at, bad_column,
       CASE WHEN bad_value IS NULL THEN 'missing' WHEN isfinite(bad_value) THEN 'negative'
            ELSE 'not_finite' END AS reason,
       b.ticker IS NOT NULL AS is_covered
FROM checked c LEFT JOIN clean_bars b ON b.ticker = c.ticker AND b.trade_date = c.trade_date
WHERE bad_column IS NOT NULL
