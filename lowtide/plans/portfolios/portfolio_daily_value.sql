-- uses: positions, clean_bars
SELECT portfolio_id, trade_date, sum(shares * close_price) AS total_value, count(*) AS n_priced, n_positions
FROM (SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS n_positions FROM positions) JOIN clean_bars USING (ticker)
GROUP BY ALL
