-- uses: valid_deliveries
WITH per_instant AS (
    SELECT *, [open_price, high_price, low_price, close_price, volume] AS bar
    FROM valid_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date, fetched_at
        ORDER BY close_price DESC, high_price DESC, low_price DESC, volume DESC, open_price DESC NULLS LAST) = 1),
changes AS (
    SELECT * FROM per_instant
    QUALIFY bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at))
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume,
       CAST(row_number() OVER in_time AS INTEGER) AS version_no,
       fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY ticker, trade_date ORDER BY fetched_at)
