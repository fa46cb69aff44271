WITH tokens AS (
    SELECT contract_address, arg_max(ticker, seq) AS ticker, count(*) AS trades,
           min(timestamp) AS first_trade_at, max(timestamp) AS last_trade_at,
           count(DISTINCT wallet_address) FILTER (action = 'BUY') AS buyers,
           count(DISTINCT wallet_address) FILTER (action = 'SELL') AS sellers,
           sum(paid) AS sol_bought, sum(received) AS sol_sold
    FROM ({{ledger_flows}}) GROUP BY contract_address
),
winners AS (
    SELECT contract_address, count(*) FILTER (net_sol > 0) AS wallets_in_profit
    FROM ({{position_totals}}) GROUP BY contract_address
)
SELECT tokens.*, {{rounded_roi}} AS roi_percentage, wallets_in_profit
FROM tokens JOIN winners USING (contract_address)
