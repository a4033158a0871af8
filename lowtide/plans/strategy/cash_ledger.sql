-- uses: load_strategy_state, distinct_runs
WITH funded AS (
    SELECT portfolio_id, run_date, cash AS opening_cash,
           month(run_date) <> lag(month(run_date), 1, last_funded_month)
                              OVER (PARTITION BY portfolio_id ORDER BY run_date) AS was_funded
    FROM distinct_runs JOIN load_strategy_state USING (portfolio_id) WHERE status <> 'corrupt')
SELECT portfolio_id, run_date, was_funded,
       count(*) FILTER (was_funded) OVER (PARTITION BY portfolio_id ORDER BY run_date) AS period_no,
       opening_cash + 1000 * period_no AS cash
FROM funded
