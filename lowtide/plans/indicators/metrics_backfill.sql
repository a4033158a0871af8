-- uses: metrics_by_reach
SELECT * EXCLUDE (reach) FROM metrics_by_reach WHERE reach = 'history'
