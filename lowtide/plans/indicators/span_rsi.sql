-- uses: gains_and_losses
WITH averaged AS (
    SELECT ticker, trade_date,
           list_reduce(list(gain) OVER so_far, lambda mean, x: mean * 13 / 15 + x * 2 / 15) AS avg_gain,
           list_reduce(list(loss) OVER so_far, lambda mean, x: mean * 13 / 15 + x * 2 / 15) AS avg_loss
    FROM gains_and_losses
    WINDOW so_far AS (PARTITION BY ticker ORDER BY trade_date))
SELECT *, 100 - 100 / (1 + avg_gain / if(avg_loss = 0, 1e-9, avg_loss)) AS rsi_14 FROM averaged
