-- Walk through each position trade by trade, counting the tokens bought and those used up.
WITH RECURSIVE trades AS MATERIALIZED (FROM ({{priced_trades}}) WHERE tokens > 0),
walk(wallet_address, contract_address, n, bought, used_before, used) AS (
    SELECT DISTINCT wallet_address, contract_address, 0::BIGINT,
           0::DECIMAL(38, 6), 0::DECIMAL(38, 6), 0::DECIMAL(38, 6)
    FROM trades
    UNION ALL
    SELECT wallet_address, contract_address, t.n, bought + if(action = 'BUY', tokens, 0), used,
           least(used + if(action = 'SELL', tokens, 0), bought)
    FROM walk JOIN trades t USING (wallet_address, contract_address) WHERE t.n = walk.n + 1
),
steps AS (SELECT * FROM trades JOIN walk USING (wallet_address, contract_address, n)),
takers AS (
    SELECT wallet_address, contract_address, message_id, timestamp, price, used_before, used
    FROM steps WHERE action = 'SELL'
    UNION ALL
    SELECT wallet_address, contract_address, NULL, NULL, NULL, max(used), max(bought)
    FROM steps GROUP BY wallet_address, contract_address
),
lots AS (
    SELECT wallet_address, contract_address, b, s,
           least(b.bought, s.used) - greatest(b.bought - b.tokens, s.used_before) AS taken
    FROM steps b JOIN takers s USING (wallet_address, contract_address) WHERE b.action = 'BUY'
)
SELECT wallet_address, contract_address, b.message_id AS buy_message_id,
       s.message_id AS sell_message_id, b.timestamp AS bought_at,
       (epoch_us(s.timestamp) - epoch_us(b.timestamp) + 500000) // 1000000 AS hold_time_seconds,
       taken AS tokens, taken * b.price AS cost_sol, taken * s.price AS proceeds_sol
FROM lots WHERE taken > 0
