-- uses: ingest_feed_files, flatten_wide_frames
WITH stacked AS (
    SELECT *, 'landed' AS source FROM raw_bars
    UNION ALL BY NAME SELECT * EXCLUDE (file_id), 'file' AS source FROM ingest_feed_files
    UNION ALL BY NAME SELECT * EXCLUDE (frame_id), 'wide' AS source FROM flatten_wide_frames)
SELECT * REPLACE (CASE WHEN isfinite(open_price) AND open_price >= 0 THEN open_price END AS open_price)
FROM stacked
WHERE trade_date IS NOT NULL
  AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price) AND isfinite(volume)
  AND least(high_price, low_price, close_price, volume) >= 0
