WITH usages AS (
    SELECT 'alias' AS kind, wallet_alias AS written, wallet_address AS address, timestamp
    FROM wallet_transactions
    UNION ALL
    SELECT 'ticker', ticker, contract_address, timestamp FROM wallet_transactions
),
users AS (
    SELECT kind, translate(trim(written, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS name,
           address, count(*) AS trades, min(timestamp) AS first_seen
    FROM usages GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY kind, name) AS addresses,
       row_number() OVER (PARTITION BY kind, name ORDER BY first_seen, address) AS use_order
FROM users WHERE name <> '' QUALIFY addresses > 1
