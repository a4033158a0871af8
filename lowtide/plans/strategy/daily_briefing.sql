-- uses: stepped_states
SELECT portfolio_id, run_date, cash, is_new_best, best_date, best_ticker, best_price, best_rsi, best_drawdown,
       n_signals, watchlist
FROM stepped_states WHERE schedule = 'logged' AND step > 0
