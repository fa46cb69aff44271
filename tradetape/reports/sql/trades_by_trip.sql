-- The ledger with the number of the trip that each row belongs to, and whether it closes it.
SELECT *, coalesce(action = 'SELL' AND sold_percent >= 100, false) AS closes,
       1 + count(*) FILTER (closes) OVER (PARTITION BY wallet_address, contract_address ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS trip_no
FROM ({{ledger_flows}})
