-- uses: clean_bars, daily_returns, screened_bars
WITH bars AS (
    SELECT s.*, volume,
           prev_close / nullif(s.close_price, 0) AS fall,
           len(list_filter([2, 3, 4, 5, 10, 20], lambda ratio: abs(fall / ratio - 1) <= 0.05)) > 0 AS is_split
    FROM screened_bars s JOIN clean_bars USING (ticker, trade_date) JOIN daily_returns USING (ticker, trade_date))
SELECT s.ticker, s.trade_date, s.close_price AS price, s.drawdown,
       bool_or(w.is_split AND w.bar_no > s.bar_no - 19) AS has_split,
       count(*) FILTER (w.close_price * 1.25 >= s.rolling_high_20) = 1 AS high_is_spike,
       s.trade_date - min(w.trade_date) > 45 AS spans_pause, s.volume = 0 AS is_untraded
FROM bars s JOIN bars w ON w.ticker = s.ticker AND w.bar_no BETWEEN s.bar_no - 19 AND s.bar_no
WHERE s.is_official
GROUP BY s.ticker, s.trade_date, s.close_price, s.drawdown, s.volume
HAVING has_split OR high_is_spike OR spans_pause OR is_untraded
