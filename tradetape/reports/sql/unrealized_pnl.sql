WITH trades AS MATERIALIZED ({{priced_trades}}),
newest AS (
    SELECT * FROM trades WHERE tokens > 0
    QUALIFY row_number() OVER (PARTITION BY contract_address
                               ORDER BY timestamp DESC, message_id DESC) <= 3
),
prices AS (
    SELECT contract_address, median(price) AS price_sol, max(timestamp) AS priced_at
    FROM newest GROUP BY contract_address
),
traded AS (
    SELECT wallet_address, contract_address,
           coalesce(sum(tokens) FILTER (action = 'SELL'), 0) AS tokens_sold,
           sum(tokens * price) FILTER (action = 'SELL') AS sol_sold,
           count(*) - count(tokens) AS unpriced_trades
    FROM trades GROUP BY ALL
),
held AS (
    SELECT wallet_address, contract_address, tokens_sold, sol_sold, unpriced_trades,
           coalesce(sum(proceeds_sol - cost_sol), 0) AS realized_sol,
           coalesce(sum(tokens) FILTER (sell_message_id IS NULL), 0) AS tokens_held,
           coalesce(sum(cost_sol) FILTER (sell_message_id IS NULL), 0) AS held_cost_sol,
           coalesce(sum(tokens) FILTER (sell_message_id IS NOT NULL), 0) AS matched_tokens,
           coalesce(sum(proceeds_sol), 0) AS matched_sol
    FROM traded LEFT JOIN ({{fifo_lots}}) USING (wallet_address, contract_address) GROUP BY ALL
)
SELECT wallet_address, contract_address, realized_sol, tokens_held, held_cost_sol, price_sol,
       priced_at, coalesce(tokens_held * price_sol, 0) - held_cost_sol AS unrealized_sol,
       matched_tokens, tokens_sold - matched_tokens AS unmatched_tokens,
       if(tokens_sold > matched_tokens, sol_sold - matched_sol, 0) AS unmatched_sol, unpriced_trades
FROM held LEFT JOIN prices USING (contract_address)
