SELECT wallet_address, contract_address,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp)) + 500000) // 1000000 AS seconds
FROM wallet_transactions GROUP BY ALL
