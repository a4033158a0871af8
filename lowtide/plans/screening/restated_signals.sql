-- uses: screened_bars, valid_deliveries
WITH known AS (
    SELECT b.ticker, b.trade_date, d.trade_date AS past_date,
           max((d.fetched_at, d.close_price))[2] AS close_price
    FROM screened_bars b JOIN valid_deliveries d
      ON d.ticker = b.ticker AND d.trade_date <= b.trade_date AND CAST(d.fetched_at AS DATE) <= b.trade_date
    GROUP BY ALL),
histories AS (
    SELECT ticker, trade_date, list(close_price ORDER BY past_date) AS closes
    FROM known GROUP BY ALL HAVING max(past_date) = trade_date),
moved AS (
    SELECT *, closes[-1] AS close_then, list_max(closes[-20:]) AS high,
           list_transform(range(1, len(closes) + 1), lambda i: closes[i] - closes[greatest(i - 1, 1)]) AS moves
    FROM histories),
averaged AS (
    SELECT *, list_reduce(moves, lambda mean, x: mean * 13 / 14 + greatest(x, 0) / 14) AS avg_gain,
              list_reduce(moves, lambda mean, x: mean * 13 / 14 + greatest(-x, 0) / 14) AS avg_loss
    FROM moved)
SELECT ticker, trade_date,
       coalesce(len(closes) >= 21 AND (close_then - high) / nullif(high, 0) <= -0.07
                AND 100 - 100 / (1 + avg_gain / nullif(avg_loss, 0)) <= 50, false) AS signal_then,
       is_official AS signal_now, close_then, close_price AS close_now
FROM screened_bars LEFT JOIN averaged USING (ticker, trade_date)
WHERE signal_then <> signal_now
