-- uses: load_strategy_state, dip_signals, listings
-- The strategy applied one run at a time, for three schedules: all logged runs, the logged runs that no later day
-- overtook, and a single run of every portfolio.
WITH RECURSIVE scheduled AS (
    SELECT 'logged' AS schedule, portfolio_id, run_date FROM runs
    UNION
    SELECT 'not_overtaken', portfolio_id, run_date FROM runs r
    WHERE NOT EXISTS (
        FROM runs o WHERE o.portfolio_id = r.portfolio_id AND o.started_at < r.started_at AND o.run_date > r.run_date)
    UNION
    SELECT 'single', portfolio_id, DATE '2025-06-20' FROM portfolios),
seen AS (
    SELECT portfolio_id, trade_date AS run_date, list_position, is_official,
           {'date': trade_date, 'ticker': ticker, 'price': price, 'rsi': rsi, 'drawdown': drawdown} AS signal
    FROM listings JOIN dip_signals USING (ticker)),
steps AS MATERIALIZED (
    SELECT schedule, portfolio_id, run_date,
           row_number() OVER (PARTITION BY schedule, portfolio_id ORDER BY run_date) AS step,
           count(*) FILTER (is_official) AS n_signals,
           coalesce(list(signal.ticker ORDER BY list_position) FILTER (signal IS NOT NULL), []) AS watchlist,
           first(signal ORDER BY signal.price, list_position) FILTER (is_official) AS candidate
    FROM scheduled LEFT JOIN seen USING (portfolio_id, run_date)
    GROUP BY schedule, portfolio_id, run_date),
states AS (
    SELECT unnest(['logged', 'not_overtaken', 'single']) AS schedule, portfolio_id, CAST(0 AS BIGINT) AS step,
           false AS was_funded, false AS is_new_best, cash, last_funded_month,
           {'date': best_date, 'ticker': best_ticker, 'price': best_price, 'rsi': best_rsi,
            'drawdown': best_drawdown} AS best
    FROM load_strategy_state WHERE status <> 'corrupt'
    UNION ALL
    SELECT s.schedule, s.portfolio_id, r.step, month(run_date) <> s.last_funded_month AS funds,
           candidate IS NOT NULL AND (funds OR s.best.price IS NULL OR candidate.price < s.best.price) AS improves,
           s.cash + if(funds, 1000, 0), CAST(month(run_date) AS INTEGER),
           CASE WHEN improves THEN candidate WHEN NOT funds THEN s.best END
    FROM states s JOIN steps r ON r.schedule = s.schedule AND r.portfolio_id = s.portfolio_id AND r.step = s.step + 1)
SELECT schedule, portfolio_id, step, run_date, was_funded, is_new_best, cash, last_funded_month,
       best.date AS best_date, best.ticker AS best_ticker, best.price AS best_price, best.rsi AS best_rsi,
       best.drawdown AS best_drawdown, n_signals, watchlist
FROM states LEFT JOIN steps USING (schedule, portfolio_id, step)
