WITH monthly AS (
    SELECT date_trunc('month', timestamp)::DATE AS month_start, wallet_address, sum(flow) AS net
    FROM ({{ledger_flows}}) GROUP BY ALL
),
graded AS (
    SELECT *, (5 * (row_number() OVER (PARTITION BY month_start ORDER BY net DESC, wallet_address) - 1)
               // count(*) OVER (PARTITION BY month_start) + 1)::INT AS quintile
    FROM monthly
),
moves AS (
    SELECT m.month_start, m.quintile, coalesce(n.quintile, 0) AS next_quintile, count(*) AS wallets
    FROM graded m LEFT JOIN graded n
        ON n.wallet_address = m.wallet_address AND n.month_start = m.month_start + INTERVAL 1 MONTH
    WHERE m.month_start < (SELECT max(month_start) FROM monthly)
    GROUP BY ALL
)
SELECT *, wallets / sum(wallets) OVER (PARTITION BY month_start, quintile) AS share FROM moves
