SELECT ticker, sector_ticker AS entered_fund, coalesce(sector_ticker, 'SECTOR0') AS fund
FROM tracked_tickers
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY entry_id) = 1
