WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([leader, follower]) AS here, unnest([follower, leader]) AS there
    FROM ({{copy_trade_pairs}})
),
reachable AS (
    SELECT here AS wallet_address, here FROM links
    UNION
    SELECT wallet_address, there FROM reachable JOIN links USING (here)
),
members AS (SELECT wallet_address, min(here) AS ring_id FROM reachable GROUP BY ALL)
SELECT wallet_address, ring_id, count(*) OVER ring AS ring_size,
       sum(sol_sold - sol_bought) OVER ring AS ring_net_sol
FROM members JOIN ({{wallet_totals}}) USING (wallet_address)
WINDOW ring AS (PARTITION BY ring_id)
