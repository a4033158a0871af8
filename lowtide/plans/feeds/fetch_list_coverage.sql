-- uses: fetch_lists, ticker_histories
SELECT portfolio_id, count(*) AS n_requested, count(h.n_bars) AS n_with_bars,
       count(*) FILTER (h.n_bars >= 21) AS n_screenable, CAST(coalesce(sum(h.n_bars), 0) AS BIGINT) AS n_bars,
       min(last_date) AS stalest_date, bool_and(h.n_bars IS NOT NULL) AS is_complete
FROM fetch_lists LEFT JOIN ticker_histories h USING (ticker)
GROUP BY portfolio_id
