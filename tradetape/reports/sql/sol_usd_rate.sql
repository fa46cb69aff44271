WITH clock AS (
    SELECT unnest(generate_series(date_trunc('hour', min(timestamp)), max(timestamp), INTERVAL 1 HOUR))
               AS hour_start
    FROM wallet_transactions
),
rates AS (
    SELECT date_trunc('hour', timestamp) AS rate_hour, count(*) AS quoted,
           median(amount_usd::DOUBLE / amount_sol::DOUBLE) AS usd_per_sol
    FROM wallet_transactions WHERE amount_usd > 0 AND amount_sol > 0 GROUP BY ALL
)
SELECT hour_start, CASE WHEN rate_hour = hour_start THEN quoted ELSE 0 END AS quotes, usd_per_sol,
       rate_hour
FROM clock ASOF LEFT JOIN rates ON hour_start >= rate_hour
