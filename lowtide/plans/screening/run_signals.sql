-- uses: dip_signals, distinct_runs, listings
SELECT portfolio_id, run_date, ticker, list_position, price, rsi, drawdown, is_official
FROM distinct_runs JOIN listings USING (portfolio_id) JOIN dip_signals USING (ticker)
WHERE trade_date = run_date
