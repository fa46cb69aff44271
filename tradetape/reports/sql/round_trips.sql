SELECT wallet_address, contract_address, trip_no, min(timestamp) AS opened_at,
       max(timestamp) FILTER (closes) AS closed_at,
       count(*) FILTER (action = 'BUY') AS buys, count(*) FILTER (action = 'SELL') AS sells,
       sum(paid) AS sol_bought, sum(received) AS sol_sold, sum(flow) AS net_sol
FROM ({{trades_by_trip}}) GROUP BY ALL
