WITH weekly AS (
    SELECT date_trunc('week', timestamp)::DATE AS week_start, wallet_address, sum(flow) AS net_sol,
           count(*) AS trades
    FROM ({{ledger_flows}}) GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY net_sol DESC, wallet_address) AS place
    FROM weekly JOIN ({{latest_alias}}) USING (wallet_address)
)
SELECT w.week_start, w.place, w.wallet_address, w.wallet_alias, w.net_sol, w.trades,
       p.place AS previous_place
FROM placed w
LEFT JOIN placed p ON p.wallet_address = w.wallet_address AND p.week_start = w.week_start - 7
WHERE w.place <= 10
