WITH compared AS (
    SELECT message_id, s.id AS ledger_id, r.action IS NOT NULL AS is_rebuilt,
           (r.amount_sol - s.amount_sol)::DECIMAL(38, 6) AS sol_difference,
           concat_ws(',',
               CASE WHEN s.timestamp <> r.timestamp THEN 'timestamp' END,
               CASE WHEN s.wallet_address <> r.wallet_address THEN 'wallet_address' END,
               CASE WHEN s.wallet_alias <> r.wallet_alias THEN 'wallet_alias' END,
               CASE WHEN s.contract_address <> r.contract_address THEN 'contract_address' END,
               CASE WHEN s.ticker <> r.ticker THEN 'ticker' END,
               CASE WHEN s.action <> r.action THEN 'action' END,
               CASE WHEN s.amount_sol <> r.amount_sol THEN 'amount_sol' END,
               CASE WHEN s.amount_usd IS DISTINCT FROM r.amount_usd THEN 'amount_usd' END,
               CASE WHEN s.market_cap IS DISTINCT FROM r.market_cap THEN 'market_cap' END,
               CASE WHEN s.sold_percent IS DISTINCT FROM r.sold_percent THEN 'sold_percent' END,
               CASE WHEN s.pnl IS DISTINCT FROM r.pnl THEN 'pnl' END) AS unequal
    FROM (SELECT * FROM wallet_transactions WHERE message_id IS NOT NULL) s
    FULL JOIN ({{history_trades}}) r USING (message_id)
)
SELECT message_id, ledger_id,
       CASE WHEN ledger_id IS NULL THEN 'missing' WHEN NOT is_rebuilt THEN 'ledger_only'
            WHEN unequal = '' THEN 'same' ELSE 'differs' END AS status,
       CASE WHEN status = 'differs' THEN unequal END AS differing_fields, sol_difference
FROM compared
