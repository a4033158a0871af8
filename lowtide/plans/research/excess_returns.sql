-- uses: daily_returns
WITH sessions AS (
    SELECT session_date AS trade_date FROM trading_sessions WHERE session_date <= DATE '2025-06-20'
    ORDER BY session_date DESC LIMIT 120),
known AS (
    SELECT r.ticker, trade_date, r.stock_return - b.stock_return AS excess
    FROM sessions JOIN daily_returns r USING (trade_date)
    JOIN (FROM daily_returns WHERE ticker = 'BENCH0') b USING (trade_date)),
filled AS (
    SELECT ticker, trade_date, coalesce(excess, 0) AS excess
    FROM (SELECT ticker, unnest((SELECT list(trade_date) FROM sessions)) AS trade_date
          FROM known GROUP BY ticker HAVING count(excess) >= 110)
    LEFT JOIN known USING (ticker, trade_date))
SELECT * FROM filled QUALIFY count(DISTINCT excess) OVER (PARTITION BY ticker) > 1
