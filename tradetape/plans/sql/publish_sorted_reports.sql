WITH reports AS (
    SELECT 'wallet_scorecard' AS report, wallet_address, wallet_alias, roi_percentage AS metric,
           sort_position
    FROM ({{wallet_scorecard}})
    UNION ALL
    SELECT 'trailing_pnl', wallet_address, wallet_alias, pnl_30d, sort_position FROM ({{trailing_pnl}})
    UNION ALL
    SELECT 'trailing_roi', wallet_address, wallet_alias, roi_30d, sort_position FROM ({{trailing_roi}})
)
SELECT *, sort_position AS stored_position FROM reports
