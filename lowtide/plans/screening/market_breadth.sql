-- uses: screened_bars, own_funds
WITH counted AS (
    SELECT trade_date, fund AS sector_ticker, count(*) AS n_screened, count(*) FILTER (on_watchlist) AS n_watchlist,
           count(*) FILTER (is_official) AS n_signals
    FROM screened_bars JOIN own_funds USING (ticker) WHERE bar_no >= 21 GROUP BY ALL)
SELECT *, n_signals / n_screened AS signal_share,
       sum(n_signals) OVER same_day / sum(n_screened) OVER same_day AS overall_share
FROM counted
WINDOW same_day AS (PARTITION BY trade_date)
