SELECT portfolio_id, ticker, sum(shares) AS shares FROM holdings
WHERE ticker IS NOT NULL AND isfinite(shares) GROUP BY ALL
