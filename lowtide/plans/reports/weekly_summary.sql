-- uses: daily_briefing, run_signals, five_bar_changes, listings
WITH fridays AS (
    SELECT * FROM daily_briefing WHERE isodow(run_date) = 5 AND portfolio_id IN (SELECT portfolio_id FROM holdings)),
logs AS (
    SELECT portfolio_id, run_date, list(ticker ORDER BY list_position) AS tickers
    FROM run_signals WHERE is_official GROUP BY ALL),
rankings AS (
    SELECT portfolio_id, run_date,
           list({'ticker': l.ticker, 'change_pct': change_pct} ORDER BY change_pct DESC, list_position) AS ranking
    FROM fridays JOIN listings l USING (portfolio_id)
    ASOF JOIN five_bar_changes c ON c.ticker = l.ticker AND c.trade_date <= run_date
    WHERE change_pct IS NOT NULL GROUP BY ALL)
SELECT portfolio_id, run_date, cash, best_date, best_ticker, best_price, coalesce(tickers, []) AS signal_log,
       coalesce(ranking, []) AS performance, if(best_date IS NULL, 'wait_for_signal', 'wait_for_lower_price') AS plan
FROM fridays LEFT JOIN logs USING (portfolio_id, run_date) LEFT JOIN rankings USING (portfolio_id, run_date)
