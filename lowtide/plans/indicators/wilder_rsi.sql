-- uses: gains_and_losses
WITH averaged AS (
    SELECT *, list_reduce(list(gain) OVER so_far, lambda mean, x: mean * 13 / 14 + x / 14) AS avg_gain,
              list_reduce(list(loss) OVER so_far, lambda mean, x: mean * 13 / 14 + x / 14) AS avg_loss
    FROM gains_and_losses
    WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, trade_date, gain, loss, avg_gain, avg_loss,
       CASE WHEN bar_no <= 14 THEN NULL WHEN avg_loss = 0 THEN 100
            ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS rsi
FROM averaged
