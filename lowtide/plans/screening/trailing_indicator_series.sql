-- uses: clean_bars, dip_scorecard
WITH kept AS (
    SELECT ticker, trade_date, close_price FROM clean_bars
    WHERE trade_date <= DATE '2025-06-20' AND ticker IN (SELECT ticker FROM dip_scorecard WHERE is_signal)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) <= 120),
moved AS (
    SELECT *, coalesce(close_price - lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date), 0) AS move
    FROM kept),
averaged AS (
    SELECT *, row_number() OVER so_far AS bar_no, max(close_price) OVER (so_far ROWS 19 PRECEDING) AS high,
           list_reduce(list(greatest(move, 0)) OVER so_far, lambda mean, x: mean * 13 / 14 + x / 14) AS avg_gain,
           list_reduce(list(greatest(-move, 0)) OVER so_far, lambda mean, x: mean * 13 / 14 + x / 14) AS avg_loss
    FROM moved
    WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, trade_date, close_price, (close_price - high) / high AS drawdown,
       if(avg_loss = 0, 100, 100 - 100 / (1 + avg_gain / avg_loss)) AS rsi
FROM averaged WHERE bar_no >= 20 AND high <> 0
