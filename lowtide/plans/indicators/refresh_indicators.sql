-- uses: screened_bars, valid_deliveries
WITH first_load AS (
    SELECT ticker, trade_date, first(close_price ORDER BY fetched_at DESC, close_price DESC) AS first_close
    FROM valid_deliveries WHERE fetched_at < TIMESTAMP '2025-06-16' GROUP BY ALL)
SELECT ticker, trade_date, close_price, drawdown, rsi,
       bool_or(close_price IS DISTINCT FROM first_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS is_affected
FROM screened_bars LEFT JOIN first_load USING (ticker, trade_date)
