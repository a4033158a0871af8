-- uses: dip_signals, listings
SELECT * FROM listings JOIN dip_signals USING (ticker) WHERE trade_date = DATE '2025-06-20'
