WITH split AS (
    SELECT upload_id, portfolio_id,
           list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM holding_files),
numbered AS (
    SELECT upload_id, portfolio_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no FROM split),
parsed AS (
    SELECT *, list_transform(
                  regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                  lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM numbered),
headers AS (
    SELECT upload_id, list_position(fields, 'Ticker') AS ticker_place, list_position(fields, 'Shares') AS shares_place
    FROM parsed WHERE line_no = 0)
SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, portfolio_id, nullif(fields[ticker_place], '') AS ticker,
       CASE WHEN regexp_full_match(fields[shares_place], '-?[0-9]+(\.[0-9]+)?')
            THEN CAST(fields[shares_place] AS DOUBLE) END AS shares
FROM parsed JOIN headers USING (upload_id)
WHERE line_no > 0 AND ticker_place IS NOT NULL AND shares_place IS NOT NULL
