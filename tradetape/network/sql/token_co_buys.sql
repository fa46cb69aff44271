WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY contract_address) AS buyers
    FROM (SELECT DISTINCT wallet_address, contract_address FROM wallet_transactions WHERE action = 'BUY')
),
pairs AS (
    SELECT a.contract_address AS contract_a, b.contract_address AS contract_b, a.buyers AS buyers_a,
           b.buyers AS buyers_b, count(*) AS common_buyers
    FROM bought a JOIN bought b USING (wallet_address)
    WHERE contract_a < contract_b GROUP BY ALL HAVING common_buyers >= 5
)
SELECT *, common_buyers * (SELECT count(DISTINCT wallet_address) FROM bought) / (buyers_a * buyers_b)
          AS lift
FROM pairs
