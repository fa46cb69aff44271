SELECT wallet_address, {{rounded_roi}} AS roi_percentage FROM ({{wallet_totals}})
