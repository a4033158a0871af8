-- uses: five_bar_changes, listings
WITH latest AS (
    SELECT * FROM five_bar_changes WHERE trade_date <= DATE '2025-06-20'
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker))
SELECT portfolio_id, ticker, start_price, end_price, change_pct,
       CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY change_pct DESC, list_position) AS INTEGER)
           AS performance_rank,
       change_pct > 0 AS is_gain
FROM listings JOIN latest USING (ticker) WHERE change_pct IS NOT NULL
