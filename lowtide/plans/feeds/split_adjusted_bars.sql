-- uses: bars_with_split_factors, signals_before_and_after_splits
SELECT ticker, trade_date, open_price / split_factor AS open_price, high_price / split_factor AS high_price,
       low_price / split_factor AS low_price, close_price / split_factor AS close_price,
       volume * split_factor AS volume, split_factor, was.is_official AS was_signal, now.is_official AS is_signal
FROM bars_with_split_factors
JOIN (FROM signals_before_and_after_splits WHERE NOT is_adjusted) was USING (ticker, trade_date)
JOIN (FROM signals_before_and_after_splits WHERE is_adjusted) now USING (ticker, trade_date)
