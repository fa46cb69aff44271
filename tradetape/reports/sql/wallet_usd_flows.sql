WITH priced AS (
    SELECT *, coalesce(amount_usd::DOUBLE, amount_sol * usd_per_sol) AS usd
    FROM wallet_transactions JOIN ({{sol_usd_rate}}) ON hour_start = date_trunc('hour', timestamp)
)
SELECT wallet_address, coalesce(sum(usd) FILTER (action = 'BUY'), 0) AS usd_bought,
       coalesce(sum(usd) FILTER (action = 'SELL'), 0) AS usd_sold,
       count(usd) - count(amount_usd) AS estimated_trades, count(*) - count(usd) AS unpriced_trades
FROM priced GROUP BY wallet_address
