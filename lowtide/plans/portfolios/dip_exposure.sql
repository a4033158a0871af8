-- uses: positions, screened_bars
SELECT portfolio_id, trade_date, sum(shares * close_price) AS long_value,
       coalesce(sum(shares * close_price) FILTER (is_official), 0) AS dip_value,
       count(*) FILTER (is_official) AS n_dipping, dip_value / nullif(long_value, 0) AS dip_share
FROM positions JOIN screened_bars USING (ticker) WHERE shares > 0
GROUP BY portfolio_id, trade_date
