-- uses: clean_bars
SELECT ticker, trade_date, volume,
       CASE WHEN count(*) OVER last_20 = 20 THEN list_avg(list(volume) OVER last_20) END AS avg_volume_20,
       volume / nullif(avg_volume_20, 0) AS rvol_20
FROM clean_bars
WINDOW last_20 AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
