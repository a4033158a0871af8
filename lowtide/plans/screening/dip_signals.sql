-- uses: screened_bars
SELECT ticker, trade_date, close_price AS price, rsi, drawdown, is_official FROM screened_bars WHERE on_watchlist
