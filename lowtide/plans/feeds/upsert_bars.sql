-- uses: clean_bars, valid_deliveries
WITH first_load AS (
    SELECT * FROM valid_deliveries
    WHERE fetched_at < TIMESTAMP '2025-06-01'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date
        ORDER BY fetched_at DESC, close_price DESC, high_price DESC, low_price DESC, volume DESC,
                 open_price DESC NULLS LAST) = 1)
SELECT b.*,
       CASE WHEN f.ticker IS NULL THEN 'inserted'
            WHEN b.open_price IS DISTINCT FROM f.open_price OR b.high_price <> f.high_price
                 OR b.low_price <> f.low_price OR b.close_price <> f.close_price OR b.volume <> f.volume
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM clean_bars b LEFT JOIN first_load f ON f.ticker = b.ticker AND f.trade_date = b.trade_date
