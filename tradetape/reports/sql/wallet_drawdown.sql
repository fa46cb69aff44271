WITH balances AS (
    SELECT *, sum(flow) OVER (PARTITION BY wallet_address ORDER BY seq) AS balance
    FROM ({{ledger_flows}})
),
falls AS (
    SELECT *, greatest(0, max(balance) OVER (PARTITION BY wallet_address ORDER BY seq)) - balance AS fall
    FROM balances
)
SELECT wallet_address, sum(flow) AS final_balance, greatest(0, max(balance)) AS peak_balance,
       -least(0, min(balance)) AS capital_needed, max(fall) AS max_drawdown,
       first(timestamp ORDER BY fall DESC, seq) FILTER (fall > 0) AS trough_at
FROM falls GROUP BY wallet_address
