WITH moment AS (SELECT max(timestamp) AS as_of FROM wallet_transactions)
SELECT * FROM ({{trailing_results}})
