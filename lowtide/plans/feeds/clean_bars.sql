-- uses: valid_deliveries
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, fetched_at
FROM valid_deliveries
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY fetched_at DESC, close_price DESC, high_price DESC, low_price DESC, volume DESC,
             open_price DESC NULLS LAST) = 1
