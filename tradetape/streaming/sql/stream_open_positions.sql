SELECT wallet_address, contract_address, min(timestamp) FILTER (action = 'BUY') AS opened_at,
       max(timestamp) AS last_trade_at, count(*) AS trades, sum(paid) AS sol_in,
       sum(received) AS sol_out
FROM ({{trades_by_trip}})
GROUP BY wallet_address, contract_address, trip_no
HAVING NOT bool_or(closes) AND opened_at IS NOT NULL
