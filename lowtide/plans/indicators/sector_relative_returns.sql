-- uses: clean_bars, daily_returns, own_funds
WITH aligned AS (
    SELECT r.ticker, r.trade_date, fund AS sector_ticker, f.close_price AS sector_close, stock_return
    FROM daily_returns r JOIN own_funds USING (ticker)
    ASOF LEFT JOIN clean_bars f ON f.ticker = fund AND f.trade_date <= r.trade_date)
SELECT *,
       sector_close / nullif(lag(sector_close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS sector_return,
       stock_return - sector_return AS rel_return
FROM aligned
