WITH dated AS (
    SELECT *, unnest([strftime(timestamp, '%Y-%m-%d'), strftime(timestamp, '%Y-%m'), 'ALL']) AS period
    FROM wallet_transactions
),
sided AS (
    SELECT *, action AS side FROM dated WHERE action IN ('BUY', 'SELL')
    UNION ALL SELECT *, 'ALL' FROM dated
)
SELECT period, side, count(*) AS trades, count(DISTINCT wallet_address) AS wallets,
       count(DISTINCT contract_address) AS contracts, sum(amount_sol) AS total_sol,
       sum(amount_usd) AS total_usd, count(*) - count(amount_usd) AS trades_without_usd
FROM sided GROUP BY ALL
