WITH placed AS (
    SELECT frame_id, unnest(headings) AS heading, generate_subscripts(headings, 1) AS place FROM wide_frames),
layouts AS (
    SELECT frame_id, heading.ticker AS ticker,
           min(place) FILTER (heading.field_name = 'Open') AS open_place,
           min(place) FILTER (heading.field_name = 'High') AS high_place,
           min(place) FILTER (heading.field_name = 'Low') AS low_place,
           min(place) FILTER (heading.field_name = 'Close') AS close_place,
           min(place) FILTER (heading.field_name = 'Volume') AS volume_place
    FROM placed WHERE heading.ticker IS NOT NULL GROUP BY ALL),
days AS (
    SELECT frame_id, fetched_at, day_row.trade_date AS trade_date,
           list_transform(day_row.cells, lambda cell: CASE WHEN NOT isnan(cell) THEN cell END) AS cells
    FROM (SELECT frame_id, fetched_at, unnest(day_rows) AS day_row FROM wide_frames))
SELECT frame_id, ticker, trade_date, cells[open_place] AS open_price, cells[high_place] AS high_price,
       cells[low_place] AS low_price, cells[close_place] AS close_price, cells[volume_place] AS volume, fetched_at
FROM layouts JOIN days USING (frame_id)
WHERE high_place + low_place + close_place + volume_place IS NOT NULL AND trade_date IS NOT NULL
  AND coalesce(open_price, high_price, low_price, close_price, volume) IS NOT NULL
