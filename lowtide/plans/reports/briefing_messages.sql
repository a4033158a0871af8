-- uses: daily_briefing, run_signals
WITH watchlists AS (
    SELECT portfolio_id, run_date,
           string_agg(printf('- **%s:** RSI: %.2f, Drawdown: %.2f%%', ticker, rsi, drawdown * 100), chr(10)
                      ORDER BY list_position) AS watchlist_text
    FROM run_signals GROUP BY ALL)
SELECT portfolio_id, run_date, strftime(run_date, 'Daily Briefing: %B %d, %Y') AS subject,
       strftime(run_date, '%A, %B %d') AS day_text, if(is_new_best, 'Actionable Update', 'Holding') AS status,
       '€' || format('{:,.2f}', cash) AS cash_text,
       best_ticker || ' €' || printf('%.2f', best_price) || ' (as of ' || best_date || ')' AS best_text,
       watchlist_text
FROM daily_briefing LEFT JOIN watchlists USING (portfolio_id, run_date)
