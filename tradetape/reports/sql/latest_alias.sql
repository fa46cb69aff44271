SELECT wallet_address, arg_max(wallet_alias, seq) AS wallet_alias
FROM ({{ledger_flows}}) GROUP BY wallet_address
