-- uses: positions, ticker_histories
SELECT portfolio_id, sum(shares * last_close) AS total_value, count(last_close) AS n_priced,
       count(*) - count(last_close) AS n_unpriced, min(last_date) AS oldest_mark, max(last_date) AS newest_mark
FROM positions LEFT JOIN ticker_histories USING (ticker)
GROUP BY portfolio_id HAVING n_priced > 0
