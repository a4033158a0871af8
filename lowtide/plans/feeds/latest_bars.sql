-- uses: clean_bars
SELECT * EXCLUDE (fetched_at),
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS INTEGER) AS recency,
       count(*) OVER (PARTITION BY ticker) AS n_bars
FROM clean_bars
QUALIFY recency <= 5
