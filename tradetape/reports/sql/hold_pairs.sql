-- Every buy with every strictly later sell of its position.
WITH buys AS (SELECT * FROM wallet_transactions WHERE action = 'BUY'),
sells AS (SELECT * FROM wallet_transactions WHERE action = 'SELL')
SELECT buys.id AS buy_id, sells.id AS sell_id, wallet_address, contract_address,
       buys.amount_sol AS buy_sol, sells.amount_sol AS sell_sol,
       epoch_us(sells.timestamp) - epoch_us(buys.timestamp) AS micros,
       (micros + 500000) // 1000000 AS hold_time_seconds
FROM buys JOIN sells USING (wallet_address, contract_address)
WHERE micros > 0
