-- uses: dip_signals
SELECT trade_date,
       CAST(row_number() OVER (PARTITION BY trade_date ORDER BY drawdown, price, ticker) AS INTEGER) AS dip_rank,
       ticker, price, rsi, drawdown
FROM dip_signals WHERE is_official
QUALIFY dip_rank <= 10
