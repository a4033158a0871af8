-- uses: clean_bars, valid_rows_of_all_sources
WITH second_bars AS (
    SELECT * FROM valid_rows_of_all_sources WHERE source = 'wide'
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, close_price DESC) = 1),
gaps AS (
    SELECT ticker, trade_date, m.close_price AS main_close,
           abs(s.close_price - m.close_price) / nullif(m.close_price, 0) AS gap
    FROM second_bars s LEFT JOIN clean_bars m USING (ticker, trade_date))
SELECT ticker, count(*) AS n_second, count(main_close) AS n_shared, count(*) FILTER (gap > 0.005) AS n_differing,
       max(gap) AS max_gap, first(trade_date ORDER BY gap DESC, trade_date) FILTER (gap IS NOT NULL) AS max_gap_date
FROM gaps GROUP BY ticker
