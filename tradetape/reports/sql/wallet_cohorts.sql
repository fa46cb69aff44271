WITH trades AS (
    SELECT *, date_trunc('week', timestamp)::DATE AS monday,
           min(monday) OVER (PARTITION BY wallet_address) AS cohort_week
    FROM ({{ledger_flows}})
),
cohorts AS (SELECT cohort_week, count(DISTINCT wallet_address) AS cohort_wallets FROM trades GROUP BY ALL),
grid AS (
    SELECT *, unnest(range(((SELECT max(monday) FROM trades) - cohort_week) // 7 + 1))::INT AS weeks_since
    FROM cohorts
),
cells AS (
    SELECT g.cohort_week, weeks_since, cohort_wallets, count(DISTINCT wallet_address) AS active_wallets,
           coalesce(sum(flow), 0) AS net_sol
    FROM grid g
    LEFT JOIN trades t ON t.cohort_week = g.cohort_week AND t.monday = g.cohort_week + 7 * weeks_since
    GROUP BY ALL
)
SELECT *, sum(net_sol) OVER (PARTITION BY cohort_week ORDER BY weeks_since) AS cumulative_net_sol
FROM cells
