-- uses: positions, clean_bars
WITH latest AS (
    SELECT ticker, trade_date AS price_date, close_price FROM clean_bars WHERE trade_date <= DATE '2025-06-20'
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker))
SELECT *, shares * close_price AS position_value,
       position_value / nullif(sum(abs(position_value)) OVER (PARTITION BY portfolio_id), 0) AS weight
FROM positions LEFT JOIN latest USING (ticker)
