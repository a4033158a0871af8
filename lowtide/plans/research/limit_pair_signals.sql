-- uses: screened_bars
WITH pairs AS (
    SELECT drawdown_limit, unnest(CAST([30, 40, 50, 55, 60] AS DOUBLE[])) AS rsi_limit
    FROM (SELECT unnest(CAST([-0.03, -0.05, -0.07, -0.1, -0.15] AS DOUBLE[])) AS drawdown_limit)),
judged AS (
    SELECT *, lead(close_price, 10) OVER in_order / nullif(close_price, 0) - 1 AS outcome,
           lead(trade_date, 10) OVER in_order AS judged_on
    FROM screened_bars
    WINDOW in_order AS (PARTITION BY ticker ORDER BY trade_date))
SELECT drawdown_limit, rsi_limit, ticker, trade_date, outcome, judged_on
FROM pairs LEFT JOIN judged ON bar_no >= 21 AND drawdown <= drawdown_limit AND rsi <= rsi_limit
