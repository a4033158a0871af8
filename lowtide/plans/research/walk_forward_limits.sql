-- uses: limit_pair_signals, clean_bars
WITH months AS (
    SELECT DISTINCT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month_start FROM clean_bars),
evidence AS (
    SELECT ticker, month_start, drawdown_limit, rsi_limit, count(outcome) FILTER (judged_on < month_start) AS n_train,
           round(avg(outcome) FILTER (judged_on < month_start), 8) AS train_return,
           count(*) FILTER (date_trunc('month', trade_date) = month_start) AS n_signals
    FROM months JOIN limit_pair_signals USING (ticker) GROUP BY ALL)
SELECT * FROM evidence WHERE n_train >= 10
QUALIFY row_number() OVER (PARTITION BY ticker, month_start ORDER BY train_return DESC, drawdown_limit, rsi_limit) = 1
