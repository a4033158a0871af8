-- uses: gains_and_losses
WITH drawdowns AS (
    SELECT ticker, bar_no, high_window, max(close_price) OVER (in_order ROWS high_window - 1 PRECEDING) AS high,
           (close_price - high) / nullif(high, 0) AS drawdown,
           lead(close_price, 10) OVER in_order / nullif(close_price, 0) - 1 AS outcome
    FROM (SELECT *, unnest([10, 20, 50, 250]) AS high_window FROM gains_and_losses)
    WINDOW in_order AS (PARTITION BY ticker, high_window ORDER BY bar_no)),
averages AS (
    SELECT ticker, bar_no, rsi_window,
           list_reduce(list(gain) OVER in_order, lambda mean, x: mean + (x - mean) / rsi_window) AS avg_gain,
           list_reduce(list(loss) OVER in_order, lambda mean, x: mean + (x - mean) / rsi_window) AS avg_loss
    FROM (SELECT *, unnest([7, 14, 21]) AS rsi_window FROM gains_and_losses)
    WINDOW in_order AS (PARTITION BY ticker, rsi_window ORDER BY bar_no)),
screened AS (
    SELECT *, drawdown <= -0.07 AND 100 - 100 / (1 + avg_gain / nullif(avg_loss, 0)) <= 50 AS is_signal
    FROM drawdowns JOIN averages USING (ticker, bar_no) WHERE bar_no > greatest(high_window, rsi_window)),
pairs AS (
    SELECT high_window, unnest([7, 14, 21]) AS rsi_window FROM (SELECT unnest([10, 20, 50, 250]) AS high_window))
SELECT high_window, rsi_window, count(ticker) AS n_screened, count(*) FILTER (is_signal) AS n_signals,
       count(outcome) FILTER (is_signal) AS n_judged, avg(outcome) FILTER (is_signal) AS mean_return,
       avg(CAST(outcome > 0 AS INTEGER)) FILTER (is_signal) AS win_share
FROM pairs LEFT JOIN screened USING (high_window, rsi_window) GROUP BY ALL
