-- uses: fetch_lists, ticker_histories, fetch_list_coverage
SELECT portfolio_id, ticker, n_bars, first_date, last_date, last_close
FROM fetch_lists JOIN ticker_histories USING (ticker)
WHERE portfolio_id IN (SELECT portfolio_id FROM fetch_list_coverage WHERE is_complete)
