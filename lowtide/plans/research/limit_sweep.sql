-- uses: limit_pair_signals
SELECT drawdown_limit, rsi_limit, count(ticker) AS n_signals, count(DISTINCT ticker) AS n_tickers,
       count(outcome) AS n_judged, avg(outcome) AS mean_return, avg(CAST(outcome > 0 AS INTEGER)) AS win_share
FROM limit_pair_signals GROUP BY ALL
