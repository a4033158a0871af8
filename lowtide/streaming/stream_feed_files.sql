-- uses: feed_file_audit
WITH files AS (
    SELECT *, status = 'ok' AS is_good, max(fetched_at) FILTER (is_good) OVER (PARTITION BY ticker) AS last_good_at
    FROM feed_file_audit JOIN (SELECT DISTINCT file_id, fetched_at FROM feed_files) USING (file_id))
SELECT ticker, count(*) AS n_files, count(*) FILTER (is_good) AS n_good,
       CAST(sum(if(is_good, n_lines, 0)) AS BIGINT) AS n_rows,
       max(file_id) FILTER (is_good AND fetched_at = last_good_at) AS last_good_file, max(last_date) AS newest_date,
       count(*) FILTER (NOT is_good AND coalesce(fetched_at > last_good_at, true)) AS n_bad_since
FROM files GROUP BY ticker
