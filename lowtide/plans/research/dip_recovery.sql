-- uses: dip_episodes, screened_bars
WITH regained AS (
    SELECT e.ticker, start_date, s.rolling_high_20 AS target_price, min(b.trade_date) AS recovery_date,
           min(b.bar_no - s.bar_no) AS bars_to_recover
    FROM dip_episodes e JOIN screened_bars s ON s.ticker = e.ticker AND s.trade_date = start_date
    LEFT JOIN screened_bars b ON b.ticker = e.ticker AND b.trade_date > start_date
                             AND b.close_price >= s.rolling_high_20
    GROUP BY ALL)
SELECT r.*, min(close_price) AS lowest_close
FROM regained r JOIN screened_bars b
  ON b.ticker = r.ticker AND b.trade_date BETWEEN start_date AND coalesce(recovery_date, DATE 'infinity')
GROUP BY ALL
