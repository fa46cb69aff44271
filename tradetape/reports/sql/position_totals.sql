-- All-time counts and exact sums per wallet and token.
SELECT wallet_address, contract_address, arg_max(ticker, seq) AS ticker,
       count(*) FILTER (action = 'BUY') AS buys, count(*) FILTER (action = 'SELL') AS sells,
       sum(paid) AS sol_bought, sum(received) AS sol_sold, sum(flow) AS net_sol,
       sum(pnl) FILTER (action = 'SELL') AS reported_pnl,
       min(timestamp) FILTER (action = 'BUY') AS entered_at
FROM ({{ledger_flows}}) GROUP BY ALL
