-- uses: clean_bars, numbered_sessions, ticker_histories
WITH missing AS (
    SELECT ticker, session_date, session_no - row_number() OVER (PARTITION BY ticker ORDER BY session_no) AS run
    FROM ticker_histories h JOIN numbered_sessions ON session_date BETWEEN first_date AND last_date
    WHERE NOT EXISTS (FROM clean_bars b WHERE b.ticker = h.ticker AND b.trade_date = session_date))
SELECT ticker, min(session_date) AS gap_start, max(session_date) AS gap_end, count(*) AS n_sessions
FROM missing GROUP BY ticker, run
