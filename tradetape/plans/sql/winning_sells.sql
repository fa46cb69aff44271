SELECT wallet_address, successful_sells FROM ({{wallet_totals}}) WHERE sells > 0
