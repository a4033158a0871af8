-- uses: cash_ledger, daily_briefing, clean_bars, ticker_histories
WITH entries AS (
    SELECT * FROM daily_briefing JOIN cash_ledger USING (portfolio_id, run_date) WHERE is_new_best
    QUALIFY run_date = min(run_date) OVER (PARTITION BY portfolio_id, period_no))
SELECT portfolio_id, count(*) AS n_entries, sum(1000 * h.last_close / best_price) AS entry_value,
       sum(1000 * (SELECT last_close FROM ticker_histories WHERE ticker = 'BENCH0') / b.close_price) AS benchmark_value,
       count(*) FILTER (h.last_close > best_price) AS n_gains
FROM entries JOIN ticker_histories h ON h.ticker = best_ticker
ASOF JOIN (FROM clean_bars WHERE ticker = 'BENCH0') b ON b.trade_date <= best_date
WHERE best_price > 0 AND b.close_price > 0
GROUP BY portfolio_id
