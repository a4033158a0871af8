-- uses: valid_rows_of_all_sources
SELECT *, count(DISTINCT source) OVER (PARTITION BY ticker, trade_date) AS n_sources
FROM valid_rows_of_all_sources
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY fetched_at DESC, close_price DESC, high_price DESC, low_price DESC, volume DESC,
             open_price DESC NULLS LAST, source) = 1
