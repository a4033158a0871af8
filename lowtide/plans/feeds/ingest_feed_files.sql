-- uses: download_lines
SELECT file_id, ticker, TRY_CAST(fields[1] AS DATE) AS trade_date,
       TRY_CAST(fields[2] AS DOUBLE) AS open_price, TRY_CAST(fields[3] AS DOUBLE) AS high_price,
       TRY_CAST(fields[4] AS DOUBLE) AS low_price, TRY_CAST(fields[5] AS DOUBLE) AS close_price,
       TRY_CAST(fields[6] AS DOUBLE) AS volume, fetched_at
FROM download_lines
WHERE file_id NOT IN (SELECT file_id FROM download_lines WHERE NOT is_good)
