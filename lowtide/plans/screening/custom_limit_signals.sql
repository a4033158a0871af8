-- uses: screened_bars, distinct_runs, listings
WITH limited AS (
    SELECT portfolio_id, run_date,
           if(drawdown_limit IS NULL OR isnan(drawdown_limit), -0.07, drawdown_limit) AS drawdown_limit,
           if(rsi_limit IS NULL OR isnan(rsi_limit), 50, rsi_limit) AS rsi_limit
    FROM distinct_runs LEFT JOIN portfolios USING (portfolio_id))
SELECT portfolio_id, run_date, ticker, close_price AS price, rsi, drawdown, drawdown_limit, rsi_limit
FROM limited JOIN listings USING (portfolio_id) JOIN screened_bars USING (ticker)
WHERE trade_date = run_date AND bar_no >= 21 AND drawdown <= drawdown_limit AND rsi <= rsi_limit
