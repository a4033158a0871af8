-- uses: bars_with_split_factors
WITH closes AS (
    SELECT ticker, trade_date, unnest([false, true]) AS is_adjusted,
           unnest([close_price, close_price / split_factor]) AS price
    FROM bars_with_split_factors),
moves AS (
    SELECT *, lag(price) OVER in_order AS prev_price, lag(trade_date) OVER in_order AS prev_date
    FROM closes WINDOW in_order AS (PARTITION BY ticker, is_adjusted ORDER BY trade_date)),
averaged AS (
    SELECT *, row_number() OVER so_far AS bar_no, max(price) OVER (so_far ROWS 19 PRECEDING) AS high,
           list_reduce(list(greatest(price - prev_price, 0)) OVER so_far, lambda m, x: m * 13 / 14 + x / 14) AS gain,
           list_reduce(list(greatest(prev_price - price, 0)) OVER so_far, lambda m, x: m * 13 / 14 + x / 14) AS loss
    FROM moves WINDOW so_far AS (PARTITION BY ticker, is_adjusted ORDER BY trade_date))
SELECT ticker, trade_date, is_adjusted, prev_date, prev_price, price,
       coalesce(bar_no >= 21 AND (price - high) / nullif(high, 0) <= -0.07
                AND 100 - 100 / (1 + gain / nullif(loss, 0)) <= 50, false) AS is_official
FROM averaged
