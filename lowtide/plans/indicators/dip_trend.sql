-- uses: screened_bars
SELECT b.ticker, b.trade_date, b.drawdown, p.drawdown AS prev_drawdown, b.rsi, p.rsi AS prev_rsi,
       CASE WHEN b.drawdown < p.drawdown THEN 'Towards Dip' WHEN b.drawdown > p.drawdown THEN 'Away from Dip'
            ELSE 'Stable' END AS drawdown_trend,
       CASE WHEN b.close_price = p.close_price OR b.rsi = p.rsi THEN 'Stable' WHEN b.rsi < p.rsi THEN 'Towards Dip'
            ELSE 'Away from Dip' END AS rsi_trend,
       CASE WHEN drawdown_trend = rsi_trend AND rsi_trend <> 'Stable' THEN rsi_trend ELSE 'Stable/Mixed' END AS trend
FROM screened_bars b JOIN screened_bars p ON p.ticker = b.ticker AND p.bar_no = b.bar_no - 1
WHERE b.bar_no >= 21
