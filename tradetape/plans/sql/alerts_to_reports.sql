WITH backfilled AS ({{history_trades}}),
wallet_transactions AS (
    SELECT message_id::VARCHAR AS id, * FROM (
        SELECT * FROM backfilled
        UNION ALL
        SELECT * FROM ({{live_trades}}) ANTI JOIN backfilled USING (message_id))
)
SELECT wallet_address, p.wallet_alias, trades, total_sells, win_rate, total_sol_gain, roi_percentage,
       pnl_1d, pnl_7d, pnl_30d, roi_1d, roi_7d, roi_30d
FROM (SELECT wallet_address, count(*) AS trades FROM wallet_transactions GROUP BY ALL)
JOIN ({{trailing_pnl}}) p USING (wallet_address)
JOIN ({{trailing_roi}}) USING (wallet_address)
LEFT JOIN ({{wallet_scorecard}}) USING (wallet_address)
