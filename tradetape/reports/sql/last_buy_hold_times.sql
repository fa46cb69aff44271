WITH trades AS ({{ledger_flows}})
SELECT s.id AS sell_id, s.wallet_address, s.contract_address, s.timestamp AS sold_at, b.id AS buy_id,
       b.amount_sol AS buy_amount_sol,
       (epoch_us(s.timestamp) - epoch_us(b.timestamp) + 500000) // 1000000 AS hold_time_seconds
FROM trades s LEFT JOIN (SELECT * FROM trades WHERE action = 'BUY') b
    ON b.wallet_address = s.wallet_address AND b.contract_address = s.contract_address
   AND b.timestamp < s.timestamp
WHERE s.action = 'SELL'
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY b.seq DESC) = 1
