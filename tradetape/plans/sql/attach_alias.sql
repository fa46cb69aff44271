SELECT wallet_address, contract_address, count(*) AS trades, a.wallet_alias
FROM wallet_transactions JOIN ({{latest_alias}}) a USING (wallet_address) GROUP BY ALL
