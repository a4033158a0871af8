-- uses: clean_bars
WITH requested AS (
    SELECT ticker FROM universe UNION SELECT ticker FROM holdings
    UNION SELECT ticker FROM tracked_tickers UNION SELECT sector_ticker FROM tracked_tickers
    UNION SELECT unnest(['BENCH0', 'SECTOR0', 'MEGA01', 'MEGA02']))
SELECT ticker,
       (SELECT count(DISTINCT portfolio_id) FROM universe u WHERE u.ticker = r.ticker) AS n_listing,
       (SELECT count(DISTINCT portfolio_id) FROM holdings h WHERE h.ticker = r.ticker) AS n_holding,
       EXISTS (FROM tracked_tickers t WHERE r.ticker IN (t.ticker, t.sector_ticker)) AS is_tracked
FROM requested r
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM clean_bars)
