-- uses: metrics_by_reach
SELECT * EXCLUDE (reach) FROM metrics_by_reach
WHERE reach = 'lookback' AND rel_return IS NOT NULL AND ticker IN (SELECT ticker FROM tracked_tickers)
