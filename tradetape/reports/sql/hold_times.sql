SELECT wallet_address, contract_address, hold_time_seconds FROM ({{hold_pairs}})
