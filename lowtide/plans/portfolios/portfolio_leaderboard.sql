-- uses: benchmark_comparison, weekly_closes
WITH latest_weeks AS (
    SELECT week_end FROM weekly_closes WHERE ticker = 'BENCH0' ORDER BY week_end DESC LIMIT 12),
taking_part AS (
    SELECT portfolio_id, arg_max(portfolio_index, week_end) AS portfolio_index,
           arg_max(benchmark_index, week_end) AS benchmark_index
    FROM benchmark_comparison JOIN latest_weeks USING (week_end)
    GROUP BY portfolio_id
    HAVING count(*) = 12 AND arg_min(portfolio_value, week_end) > 0 AND arg_min(benchmark_close, week_end) > 0)
SELECT *, round(portfolio_index - benchmark_index, 4) AS excess_points,
       rank() OVER (ORDER BY excess_points DESC) AS leader_rank, leader_rank / count(*) OVER () AS top_fraction
FROM taking_part
