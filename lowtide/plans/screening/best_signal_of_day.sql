-- uses: run_signals, distinct_runs
WITH counted AS (
    SELECT portfolio_id, run_date, count(*) FILTER (is_official) AS n_signals, count(ticker) AS n_watchlist
    FROM distinct_runs LEFT JOIN run_signals USING (portfolio_id, run_date) GROUP BY ALL),
best AS (
    SELECT portfolio_id, run_date, ticker, price, rsi, drawdown FROM run_signals WHERE is_official
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, run_date ORDER BY price, list_position) = 1)
SELECT * FROM counted LEFT JOIN best USING (portfolio_id, run_date)
