-- uses: stepped_states
SELECT portfolio_id, run_date, was_funded, is_new_best, cash, last_funded_month,
       best_date, best_ticker, best_price, best_rsi, best_drawdown
FROM stepped_states WHERE schedule = 'not_overtaken' AND step > 0
