WITH RECURSIVE links AS MATERIALIZED ({{copy_trade_pairs}}),
linked AS (SELECT leader AS wallet_address FROM links UNION SELECT follower FROM links),
paths AS (
    SELECT leader AS wallet_address, leader AS origin, 0 AS hops
    FROM links WHERE leader NOT IN (SELECT follower FROM links)
    UNION
    SELECT follower, origin, hops + 1 FROM paths JOIN links ON leader = wallet_address
    WHERE hops < (SELECT count(*) FROM linked)
)
SELECT wallet_address, first(origin ORDER BY hops, origin) AS origin, min(hops) AS hops
FROM linked LEFT JOIN paths USING (wallet_address) GROUP BY wallet_address
