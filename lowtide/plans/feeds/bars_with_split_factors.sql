-- uses: recorded_splits
WITH valid AS (
    SELECT * REPLACE (CASE WHEN isfinite(open_price) AND open_price >= 0 THEN open_price END AS open_price)
    FROM (FROM raw_bars UNION ALL BY NAME FROM archived_bars)
    WHERE trade_date IS NOT NULL
      AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price) AND isfinite(volume)
      AND least(high_price, low_price, close_price, volume) >= 0),
bars AS (
    SELECT *, max(trade_date) OVER (PARTITION BY ticker) AS last_date
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date
        ORDER BY fetched_at DESC, close_price DESC, high_price DESC, low_price DESC, volume DESC,
                 open_price DESC NULLS LAST) = 1)
SELECT *, coalesce((SELECT product(ratio ORDER BY ex_date) FROM recorded_splits s
                    WHERE s.ticker = b.ticker AND trade_date < ex_date AND ex_date <= last_date
                      AND CAST(fetched_at AS DATE) <= ex_date), 1) AS split_factor
FROM bars b
