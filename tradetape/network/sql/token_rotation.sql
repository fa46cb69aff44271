WITH trades AS (
    SELECT *, row_number() OVER (PARTITION BY wallet_address ORDER BY seq) AS n
    FROM ({{ledger_flows}})
)
SELECT s.contract_address AS from_contract, b.contract_address AS to_contract,
       count(*) AS rotations, count(DISTINCT b.wallet_address) AS wallets,
       sum(least(s.amount_sol, b.amount_sol)) AS sol_moved, max(b.timestamp) AS last_at
FROM trades s JOIN trades b ON b.wallet_address = s.wallet_address AND b.n = s.n + 1
WHERE s.action = 'SELL' AND b.action = 'BUY' AND s.contract_address <> b.contract_address
  AND b.timestamp <= s.timestamp + INTERVAL 60 MINUTES
GROUP BY ALL
