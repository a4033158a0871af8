SELECT portfolio_id, ticker FROM universe
UNION
SELECT portfolio_id, unnest(['BENCH0', 'MEGA01', 'MEGA02']) FROM universe
