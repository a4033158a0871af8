-- uses: positions, clean_bars, ticker_histories
WITH priced AS (
    SELECT portfolio_id, ticker, shares, max(first_date) OVER (PARTITION BY portfolio_id) AS start_date
    FROM positions JOIN ticker_histories USING (ticker) WHERE first_date <= DATE '2025-06-20'),
valued AS (
    SELECT portfolio_id, session_date, sum(shares * close_price) AS carried_value,
           count(*) FILTER (trade_date < session_date) AS n_stale
    FROM priced p JOIN trading_sessions ON session_date BETWEEN start_date AND DATE '2025-06-20'
    ASOF JOIN clean_bars b ON b.ticker = p.ticker AND b.trade_date <= session_date
    GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER last_20 = 20 THEN max(carried_value) OVER last_20 END AS high_20,
       CASE WHEN high_20 > 0 THEN carried_value / high_20 END AS ratio_to_high
FROM valued
WINDOW last_20 AS (PARTITION BY portfolio_id ORDER BY session_date ROWS 19 PRECEDING)
