-- Each round trip that has a buy, from that buy to its full sell.
SELECT wallet_address, contract_address, min(timestamp) FILTER (action = 'BUY') AS opened_at,
       max(timestamp) FILTER (closes) AS closed_at
FROM ({{trades_by_trip}})
GROUP BY wallet_address, contract_address, trip_no HAVING opened_at IS NOT NULL
