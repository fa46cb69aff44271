SELECT contract_address, date_trunc('hour', timestamp) AS hour_start,
       count(*) FILTER (action = 'BUY') AS buys, count(*) FILTER (action = 'SELL') AS sells,
       coalesce(sum(amount_sol) FILTER (action = 'BUY'), 0) AS sol_bought,
       coalesce(sum(amount_sol) FILTER (action = 'SELL'), 0) AS sol_sold,
       count(DISTINCT wallet_address) AS wallets
FROM ({{live_trades}}) GROUP BY ALL
