WITH RECURSIVE trades AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY wallet_address, contract_address ORDER BY seq) AS step,
           CASE WHEN action = 'SELL' THEN least(greatest(coalesce(sold_percent, 0), 0), 100) / 100
                ELSE 0 END AS share
    FROM ({{ledger_flows}})
),
open_costs AS (
    SELECT wallet_address, contract_address, step, 0::DOUBLE AS open_cost FROM trades WHERE step = 1
    UNION ALL
    SELECT wallet_address, contract_address, step + 1, open_cost * (1 - share) + paid
    FROM open_costs JOIN trades USING (wallet_address, contract_address, step)
)
SELECT id AS sell_id, wallet_address, contract_address, open_cost * share AS cost_released,
       open_cost * (1 - share) AS cost_left,
       CASE WHEN sold_percent IS NOT NULL THEN amount_sol - cost_released END AS realized_pnl,
       pnl AS reported_pnl
FROM trades JOIN open_costs USING (wallet_address, contract_address, step)
WHERE action = 'SELL'
