-- uses: download_lines, ingest_feed_files
WITH files AS (
    SELECT file_id, ticker, fetched_at, count(*) AS n_deliveries FROM feed_files GROUP BY ALL),
counted AS (
    SELECT *,
           (SELECT count(*) FROM download_lines l WHERE l.file_id = f.file_id) AS n_lines,
           (SELECT count(*) FROM download_lines l WHERE l.file_id = f.file_id AND NOT is_good) AS n_bad_lines
    FROM files f),
judged AS (
    SELECT *, CASE WHEN n_lines = 0 THEN 'empty' WHEN n_bad_lines > 0 THEN 'failed' ELSE 'ok' END AS status
    FROM counted)
SELECT file_id, ticker, n_deliveries, status, n_lines, n_bad_lines,
       (SELECT min(trade_date) FROM ingest_feed_files r WHERE r.file_id = j.file_id) AS first_date,
       (SELECT max(trade_date) FROM ingest_feed_files r WHERE r.file_id = j.file_id) AS last_date,
       status <> 'ok' AND NOT EXISTS (
           FROM judged o WHERE o.ticker = j.ticker AND o.status = 'ok' AND o.fetched_at > j.fetched_at
       ) AS needs_refetch
FROM judged j
