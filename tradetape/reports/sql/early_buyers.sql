WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY contract_address ORDER BY entered_at, wallet_address) <= 3
              AS early
    FROM ({{position_totals}}) WHERE buys > 0
    QUALIFY count(*) OVER (PARTITION BY contract_address) >= 10
)
SELECT wallet_address, count(*) AS contracts_entered, count(*) FILTER (early) AS early_entries,
       round((early_entries * 100000 // contracts_entered) * 0.001, 2)::DECIMAL(38, 2) AS early_rate,
       coalesce(sum(net_sol) FILTER (early), 0) AS early_net_sol
FROM entries GROUP BY wallet_address
