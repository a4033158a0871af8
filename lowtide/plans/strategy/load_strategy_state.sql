WITH documents AS (
    SELECT portfolio_id, body, CASE WHEN json_valid(body) THEN body END AS state,
           state -> '$.cash_on_hand' AS saved_cash, state -> '$.last_capital_injection_month' AS saved_month,
           state -> '$.this_months_best_signal' AS best
    FROM portfolios LEFT JOIN state_files USING (portfolio_id)),
judged AS (
    SELECT *, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers,
           coalesce(json_type(saved_cash) IN numbers
               AND coalesce(json_type(saved_month), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
               AND (coalesce(json_type(best), 'NULL') = 'NULL' OR (
                   regexp_full_match(best ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND TRY_CAST(best ->> '$.date' AS DATE) IS NOT NULL AND json_type(best, '$.ticker') = 'VARCHAR'
                   AND json_type(best, '$.price') IN numbers AND json_type(best, '$.rsi') IN numbers
                   AND json_type(best, '$.drawdown') IN numbers)), false) AS is_sound
    FROM documents)
SELECT portfolio_id, 'loaded' AS status, TRY_CAST(saved_cash AS DOUBLE) AS cash,
       coalesce(TRY_CAST(saved_month AS INTEGER), 0) AS last_funded_month,
       TRY_CAST(best ->> '$.date' AS DATE) AS best_date, best ->> '$.ticker' AS best_ticker,
       TRY_CAST(best ->> '$.price' AS DOUBLE) AS best_price, TRY_CAST(best ->> '$.rsi' AS DOUBLE) AS best_rsi,
       TRY_CAST(best ->> '$.drawdown' AS DOUBLE) AS best_drawdown
FROM judged WHERE is_sound
UNION ALL BY NAME
SELECT portfolio_id, 'default' AS status, 0 AS cash, 0 AS last_funded_month FROM judged WHERE body IS NULL
UNION ALL BY NAME
SELECT portfolio_id, 'corrupt' AS status FROM judged WHERE body IS NOT NULL AND NOT is_sound
