-- uses: valid_deliveries
WITH on_time AS (
    SELECT ticker, trade_date, first(close_price ORDER BY fetched_at DESC, close_price DESC) AS price
    FROM valid_deliveries WHERE CAST(fetched_at AS DATE) <= trade_date + 3 GROUP BY ALL),
moved AS (
    SELECT *, coalesce(price - lag(price) OVER (PARTITION BY ticker ORDER BY trade_date), 0) AS move FROM on_time),
averaged AS (
    SELECT *, row_number() OVER so_far AS bar_no, max(price) OVER (so_far ROWS 19 PRECEDING) AS high,
           list_reduce(list(greatest(move, 0)) OVER so_far, lambda mean, x: mean * 13 / 14 + x / 14) AS avg_gain,
           list_reduce(list(greatest(-move, 0)) OVER so_far, lambda mean, x: mean * 13 / 14 + x / 14) AS avg_loss
    FROM moved
    WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, trade_date, price, if(avg_loss = 0, 100, 100 - 100 / (1 + avg_gain / avg_loss)) AS rsi,
       (price - high) / nullif(high, 0) AS drawdown, drawdown <= -0.07 AND rsi <= 50 AS is_official
FROM averaged WHERE bar_no >= 21 AND drawdown <= -0.05 AND rsi <= 55
