SELECT wallet_address, contract_address, s.timestamp AS sold_at, count(*) AS pairs,
       min(b.timestamp) AS first_bought_at, max(b.timestamp) AS last_bought_at
FROM wallet_transactions b JOIN wallet_transactions s USING (wallet_address, contract_address)
WHERE b.action = 'BUY' AND s.action = 'SELL' AND s.timestamp > b.timestamp
GROUP BY wallet_address, contract_address, s.id, s.timestamp
