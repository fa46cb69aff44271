-- All-time counts and exact sums per wallet.
SELECT wallet_address, arg_max(wallet_alias, seq) AS wallet_alias,
       count(*) FILTER (action = 'BUY') AS buys, count(*) FILTER (action = 'SELL') AS sells,
       sum(paid) AS sol_bought, sum(received) AS sol_sold,
       count(DISTINCT message_id) FILTER (action = 'SELL' AND pnl > 0) AS successful_sells,
       count(DISTINCT message_id) FILTER (action = 'SELL') AS total_sells,
       count(DISTINCT contract_address) FILTER (action = 'SELL') AS total_contracts_traded
FROM ({{ledger_flows}}) GROUP BY wallet_address
