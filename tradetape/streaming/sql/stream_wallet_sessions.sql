WITH marked AS (
    SELECT *, timestamp > INTERVAL 30 MINUTES
              + lag(timestamp) OVER (PARTITION BY wallet_address ORDER BY seq) AS after_pause
    FROM ({{ledger_flows}})
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY wallet_address ORDER BY seq) AS burst
    FROM marked
)
SELECT wallet_address, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS trades, count(DISTINCT contract_address) AS contracts, sum(flow) AS net_sol
FROM numbered GROUP BY wallet_address, burst
