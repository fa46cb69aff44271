WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY wallet_address ORDER BY seq)
              - row_number() OVER (PARTITION BY wallet_address, wallet_alias ORDER BY seq) AS run
    FROM ({{ledger_flows}})
),
runs AS (
    SELECT wallet_address, wallet_alias, run, min(seq) AS starts, min(timestamp) AS valid_from,
           count(*) AS trades
    FROM marked GROUP BY ALL
)
SELECT wallet_address, row_number() OVER wallet AS version, wallet_alias, valid_from,
       lead(valid_from) OVER wallet AS valid_to, trades
FROM runs WINDOW wallet AS (PARTITION BY wallet_address ORDER BY starts)
