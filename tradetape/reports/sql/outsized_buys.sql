WITH compared AS (
    SELECT *, count(*) OVER baseline AS baseline_buys, sum(amount_sol) OVER baseline AS total
    FROM wallet_transactions WHERE action = 'BUY'
    WINDOW baseline AS (PARTITION BY wallet_address ORDER BY timestamp
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT id, wallet_address, contract_address, timestamp, amount_sol, baseline_buys,
       total / baseline_buys AS baseline_mean_sol, amount_sol / baseline_mean_sol AS size_ratio
FROM compared WHERE baseline_buys >= 5 AND total > 0 AND amount_sol * baseline_buys > 5 * total
