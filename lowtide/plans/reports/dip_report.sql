-- uses: dip_scorecard
SELECT portfolio_id, count(*) FILTER (is_signal) AS n_opportunities,
       'Daily Portfolio Dip Report: 2025-06-20 - '
           || if(n_opportunities > 0, n_opportunities || ' Opportunities Found!',
                 'No immediate dip buying opportunities were identified today.') AS subject,
       list(concat_ws('|', ticker, coalesce(printf('%.2f%%', drawdown * 100), 'N/A'),
                      coalesce(printf('%.2f', rsi), 'N/A'), if(meets_drawdown, 'Yes', 'No'),
                      if(meets_rsi, 'Yes', 'No'), coalesce(trend, 'N/A'), if(is_signal, 'Yes', 'No'),
                      'https://quotes.example/' || ticker) ORDER BY list_position) AS table_lines
FROM dip_scorecard GROUP BY portfolio_id
