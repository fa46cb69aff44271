WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY wallet_address) AS size
    FROM (SELECT DISTINCT wallet_address, contract_address FROM wallet_transactions WHERE action = 'BUY')
    QUALIFY size >= 5
)
SELECT a.wallet_address AS wallet_a, b.wallet_address AS wallet_b, count(*) AS common_contracts,
       common_contracts / (a.size + b.size - common_contracts) AS similarity
FROM bought a JOIN bought b USING (contract_address)
WHERE wallet_a < wallet_b
GROUP BY wallet_a, wallet_b, a.size, b.size HAVING similarity >= 0.5
