-- uses: cash_ledger, daily_briefing
WITH periods AS (
    SELECT portfolio_id, period_no, min(run_date) AS first_run, max(run_date) AS last_run, count(*) AS n_runs,
           count(*) FILTER (is_new_best) AS n_new_best
    FROM cash_ledger JOIN daily_briefing USING (portfolio_id, run_date) GROUP BY ALL)
SELECT p.*, best_date, best_ticker, best_price, best_rsi, best_drawdown
FROM periods p JOIN daily_briefing b ON b.portfolio_id = p.portfolio_id AND b.run_date = p.last_run
