WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, timestamp) - to_minutes(unnest([0, 5])) AS window_start
    FROM wallet_transactions WHERE action = 'BUY'
)
SELECT contract_address, window_start, count(DISTINCT wallet_address) AS buyers, count(*) AS buys,
       sum(amount_sol) AS sol_bought, min(timestamp) AS first_buy_at
FROM windowed GROUP BY ALL HAVING buyers >= 3
