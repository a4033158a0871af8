-- uses: portfolio_daily_value, weekly_closes
WITH weekly AS (
    SELECT portfolio_id, trade_date + CAST((12 - isodow(trade_date)) % 7 AS INTEGER) AS week_end,
           arg_max(total_value, trade_date) AS portfolio_value
    FROM portfolio_daily_value GROUP BY ALL),
kept AS (
    SELECT weekly.*, close_price AS benchmark_close
    FROM weekly JOIN weekly_closes USING (week_end) WHERE ticker = 'BENCH0'
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY week_end DESC) <= 12)
SELECT *, portfolio_value / nullif(first(portfolio_value) OVER in_order, 0) * 100 AS portfolio_index,
       benchmark_close / nullif(first(benchmark_close) OVER in_order, 0) * 100 AS benchmark_index
FROM kept
WINDOW in_order AS (PARTITION BY portfolio_id ORDER BY week_end)
