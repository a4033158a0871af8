SELECT portfolio_id, ticker, min(list_position) AS list_position FROM universe GROUP BY ALL
