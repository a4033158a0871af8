SELECT * REPLACE (CASE WHEN isfinite(open_price) AND open_price >= 0 THEN open_price END AS open_price)
FROM raw_bars
WHERE trade_date IS NOT NULL
  AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price) AND isfinite(volume)
  AND least(high_price, low_price, close_price, volume) >= 0
