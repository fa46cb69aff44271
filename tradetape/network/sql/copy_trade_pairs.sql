WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY wallet_address) AS breadth
    FROM ({{position_totals}}) WHERE buys > 0
)
SELECT l.wallet_address AS leader, f.wallet_address AS follower, count(*) AS copied_contracts,
       f.breadth AS follower_contracts,
       avg(epoch_us(f.entered_at) - epoch_us(l.entered_at)) / 1000000 AS mean_delay_seconds,
       sum(l.net_sol) AS leader_net_sol, sum(f.net_sol) AS follower_net_sol
FROM entries l JOIN entries f USING (contract_address)
WHERE f.entered_at > l.entered_at AND f.entered_at <= l.entered_at + INTERVAL 60 SECONDS
GROUP BY ALL HAVING copied_contracts >= 3
