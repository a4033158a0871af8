SELECT ticker, ex_date, arg_max(split_ratio, action_id) AS ratio
FROM corporate_actions
WHERE ex_date IS NOT NULL AND isfinite(split_ratio) AND split_ratio > 0
GROUP BY ALL
HAVING ratio <> 1
