WITH marked AS (
    SELECT *, coalesce(timestamp <= INTERVAL 10 SECONDS + lag(timestamp) OVER (
        PARTITION BY wallet_address, contract_address, action, amount_sol ORDER BY seq), false) AS again
    FROM ({{ledger_flows}})
)
SELECT r.id, o.id AS original_id, wallet_address, contract_address, action, amount_sol,
       epoch_us(r.timestamp) - epoch_us(o.timestamp) AS delay_micros
FROM marked r JOIN marked o USING (wallet_address, contract_address, action, amount_sol)
WHERE r.again AND NOT o.again AND o.seq < r.seq
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY o.seq DESC) = 1
