-- uses: clean_bars, dip_trend, listings
WITH latest AS (
    SELECT ticker, max(trade_date) AS trade_date FROM clean_bars WHERE trade_date <= DATE '2025-06-20' GROUP BY ticker)
SELECT portfolio_id, ticker, list_position, trade_date, drawdown, rsi,
       coalesce(drawdown <= -0.07, false) AS meets_drawdown, coalesce(rsi <= 50, false) AS meets_rsi, trend,
       meets_drawdown AND meets_rsi AS is_signal
FROM listings LEFT JOIN latest USING (ticker) LEFT JOIN dip_trend USING (ticker, trade_date)
