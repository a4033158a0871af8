-- uses: missing_tickers, ticker_histories
SELECT m.ticker, first(h.ticker ORDER BY last_date DESC, h.ticker) AS suggested_ticker, count(*) AS n_candidates,
       n_listing, n_holding, is_tracked
FROM missing_tickers m JOIN ticker_histories h
  ON upper(regexp_replace(h.ticker, '[ \t./_-]', '', 'g')) = upper(regexp_replace(m.ticker, '[ \t./_-]', '', 'g'))
GROUP BY ALL
