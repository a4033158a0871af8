-- uses: recorded_splits, signals_before_and_after_splits
WITH moves AS (
    SELECT *, nullif(prev_price, 0) / nullif(price, 0) AS step, nullif(price, 0) / nullif(prev_price, 0) AS step_back,
           len([r FOR r IN [2, 3, 4, 5, 10, 20] IF abs(step / r - 1) <= 0.05]) > 0 AS falls,
           len([r FOR r IN [2, 3, 4, 5, 10, 20] IF abs(step_back / r - 1) <= 0.05]) > 0 AS rises
    FROM signals_before_and_after_splits),
raw AS (
    SELECT *, is_official AND bool_or(falls) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 18 PRECEDING) AS flagged
    FROM moves WHERE NOT is_adjusted),
steps AS (
    SELECT raw.ticker, raw.trade_date,
           (SELECT product(ratio ORDER BY ex_date) FROM recorded_splits s
            WHERE s.ticker = raw.ticker AND ex_date > raw.prev_date AND ex_date <= raw.trade_date) AS recorded_ratio,
           raw.step AS raw_step, adjusted.step AS adjusted_step,
           CASE WHEN adjusted.falls OR adjusted.rises THEN 'unexplained'
                WHEN raw.falls OR raw.rises THEN 'repaired' ELSE 'no_jump' END AS status,
           flagged AS is_flagged
    FROM raw JOIN moves adjusted USING (ticker, trade_date)
    WHERE adjusted.is_adjusted)
SELECT * FROM steps WHERE recorded_ratio IS NOT NULL OR status <> 'no_jump'
