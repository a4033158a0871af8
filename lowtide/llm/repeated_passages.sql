WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS place,
           unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS wording
    FROM texts),
repeats AS (SELECT doc_id, place, true AS opens FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY wording)),
judged AS (
    SELECT doc_id, place, word, count(opens) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS goes
    FROM places LEFT JOIN repeats USING (doc_id, place))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
