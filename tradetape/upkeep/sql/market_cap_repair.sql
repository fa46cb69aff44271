WITH trades AS ({{trades_with_true_cap}})
SELECT message_id, w.timestamp, w.wallet_address, w.amount_sol,
       coalesce(true_cap, w.market_cap) AS market_cap,
       CASE WHEN true_cap IS NOT NULL AND true_cap IS DISTINCT FROM w.market_cap
            THEN 'updated' ELSE 'unchanged' END AS change
FROM wallet_transactions w LEFT JOIN trades USING (message_id)
UNION ALL
SELECT message_id, timestamp, wallet_address, amount_sol, true_cap, 'inserted'
FROM trades ANTI JOIN wallet_transactions USING (message_id)
