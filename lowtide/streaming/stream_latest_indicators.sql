-- uses: screened_bars, dip_trend
SELECT ticker, bar_no AS n_bars, trade_date, close_price, t.drawdown, t.rsi, trend, is_official AS is_signal
FROM screened_bars LEFT JOIN dip_trend t USING (ticker, trade_date) WHERE is_latest
