SELECT *, false AS added FROM ({{stored_trades}})
UNION ALL
SELECT *, true FROM ({{history_trades}}) ANTI JOIN wallet_transactions USING (message_id)
