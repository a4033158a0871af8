-- uses: dip_signals, distinct_runs, listings
SELECT portfolio_id, run_date, trade_date AS signal_date, ticker,
       CAST(row_number() OVER (PARTITION BY portfolio_id, run_date ORDER BY trade_date, list_position) AS INTEGER)
           AS entry_no,
       price, rsi
FROM (SELECT *, run_date - CAST(isodow(run_date) - 1 AS INTEGER) AS monday FROM distinct_runs)
JOIN listings USING (portfolio_id) JOIN dip_signals USING (ticker)
WHERE is_official AND trade_date BETWEEN monday AND least(run_date, monday + 4)
