SELECT DISTINCT portfolio_id, run_date FROM runs
