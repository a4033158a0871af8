-- uses: screened_bars, own_funds, relative_volume, average_true_range
WITH signals AS (
    SELECT ticker, trade_date, drawdown, rvol_20,
           CASE WHEN atr_14 > 0 THEN (rolling_high_20 - close_price) / atr_14 END AS depth_in_atr,
           coalesce(fund, 'SECTOR0') AS sector_ticker
    FROM screened_bars JOIN relative_volume USING (ticker, trade_date)
    JOIN average_true_range USING (ticker, trade_date) LEFT JOIN own_funds USING (ticker)
    WHERE is_official)
SELECT s.*, f.drawdown AS sector_drawdown, coalesce(f.drawdown <= -0.07, false) AS is_sector_wide
FROM signals s ASOF LEFT JOIN screened_bars f ON f.ticker = s.sector_ticker AND f.trade_date <= s.trade_date
