WITH lines AS (
    SELECT file_id, ticker, fetched_at,
           unnest(list_filter(regexp_split_to_array(body, '\r?\n'), lambda part: part <> '')[2:]) AS line
    FROM (SELECT DISTINCT * FROM feed_files))
SELECT *, string_split(line, ',') AS fields,
       regexp_full_match(line, '[0-9]{4}-[0-9]{2}-[0-9]{2}(,-?[0-9]+(\.[0-9]+)?){5}')
           AND coalesce(TRY_CAST(line[:10] AS DATE) >= DATE '0001-01-01', false) AS is_good
FROM lines
