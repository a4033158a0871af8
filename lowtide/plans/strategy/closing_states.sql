-- uses: stepped_states
SELECT portfolio_id, run_date AS last_run_date, cash, last_funded_month,
       best_date, best_ticker, best_price, best_rsi, best_drawdown
FROM stepped_states WHERE schedule = 'logged'
QUALIFY step = max(step) OVER (PARTITION BY portfolio_id)
