SELECT wallet_address, total_sells, total_contracts_traded FROM ({{wallet_totals}}) WHERE sells > 0
