SELECT * EXCLUDE (reported_pnl, entered_at), {{rounded_roi}} AS roi_percentage, reported_pnl,
       row_number() OVER (PARTITION BY wallet_address ORDER BY net_sol DESC, contract_address)
           AS rank_in_wallet
FROM ({{position_totals}})
