SELECT wallet_address,
       coalesce(sum(paid) FILTER (timestamp >= '2024-01-30'), 0) AS bought_1d,
       coalesce(sum(received) FILTER (timestamp >= '2024-01-30'), 0) AS sold_1d,
       coalesce(sum(paid) FILTER (timestamp >= '2024-01-24'), 0) AS bought_7d,
       coalesce(sum(received) FILTER (timestamp >= '2024-01-24'), 0) AS sold_7d,
       coalesce(sum(paid) FILTER (timestamp >= '2024-01-01'), 0) AS bought_30d,
       coalesce(sum(received) FILTER (timestamp >= '2024-01-01'), 0) AS sold_30d
FROM ({{ledger_flows}}) GROUP BY wallet_address
