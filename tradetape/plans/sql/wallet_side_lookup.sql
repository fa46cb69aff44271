SELECT * FROM ({{wallet_totals}}) WHERE sells > 0
