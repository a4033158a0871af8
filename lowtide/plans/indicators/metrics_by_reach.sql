-- uses: clean_bars
WITH reached AS (
    SELECT 'history' AS reach, * FROM clean_bars
    UNION ALL
    SELECT 'lookback', * FROM clean_bars WHERE trade_date BETWEEN DATE '2025-06-20' - 180 AND DATE '2025-06-20'),
aligned AS (
    SELECT b.*, f.close_price AS sector_close
    FROM reached b ASOF LEFT JOIN (FROM reached WHERE ticker = 'SECTOR0') f
      ON f.reach = b.reach AND f.trade_date <= b.trade_date),
moved AS (
    SELECT *, lag(close_price) OVER so_far AS prev_close, lag(sector_close) OVER so_far AS prev_sector_close,
           greatest(close_price - prev_close, 0) AS gain, greatest(prev_close - close_price, 0) AS loss,
           greatest(high_price - low_price, abs(high_price - prev_close), abs(low_price - prev_close)) AS true_range
    FROM aligned
    WINDOW so_far AS (PARTITION BY reach, ticker ORDER BY trade_date)),
averaged AS (
    SELECT *, max(close_price) OVER last_20 AS rolling_high_20, list_avg(list(volume) OVER last_20) AS avg_volume_20,
           list_reduce(list(true_range) OVER so_far, lambda mean, x: mean * 13 / 15 + x * 2 / 15) AS atr_14,
           list_reduce(list(gain) OVER so_far, lambda mean, x: mean * 13 / 15 + x * 2 / 15) AS avg_gain,
           list_reduce(list(loss) OVER so_far, lambda mean, x: mean * 13 / 15 + x * 2 / 15) AS avg_loss
    FROM moved
    WINDOW so_far AS (PARTITION BY reach, ticker ORDER BY trade_date), last_20 AS (so_far ROWS 19 PRECEDING)
    QUALIFY row_number() OVER so_far >= 20)
SELECT reach, trade_date, ticker, close_price, rolling_high_20,
       (close_price - rolling_high_20) / rolling_high_20 AS drawdown_20, atr_14,
       (prev_close - close_price) / prev_close AS daily_pct_drop,
       100 - 100 / (1 + avg_gain / if(avg_loss = 0, 1e-9, avg_loss)) AS rsi_14,
       avg_volume_20, volume / avg_volume_20 AS rvol_20, sector_close, close_price / prev_close - 1 AS stock_return,
       sector_close / nullif(prev_sector_close, 0) - 1 AS sector_return, stock_return - sector_return AS rel_return
FROM averaged
WHERE rolling_high_20 <> 0 AND prev_close <> 0 AND avg_volume_20 <> 0
