-- uses: stepped_states
SELECT portfolio_id, was_funded, cash, last_funded_month, n_signals, len(watchlist) AS n_watchlist, is_new_best,
       best_date, best_ticker, best_price, best_rsi, best_drawdown
FROM stepped_states WHERE schedule = 'single' AND step = 1
