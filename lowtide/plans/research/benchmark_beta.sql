-- uses: daily_returns
WITH paired AS (
    SELECT r.ticker, r.stock_return AS y,
           b.close_price / nullif(lag(b.close_price) OVER (PARTITION BY r.ticker ORDER BY r.trade_date), 0) - 1 AS x
    FROM daily_returns r ASOF LEFT JOIN (FROM daily_returns WHERE ticker = 'BENCH0') b ON b.trade_date <= r.trade_date)
SELECT ticker, count(*) AS n_returns, regr_slope(y, x) AS beta, regr_intercept(y, x) AS alpha,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM paired WHERE ticker <> 'BENCH0' AND x IS NOT NULL AND y IS NOT NULL
GROUP BY ticker HAVING count(*) >= 20 AND min(x) < max(x)
