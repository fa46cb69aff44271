WITH moment AS (SELECT TIMESTAMP '2024-01-31' AS as_of)
SELECT wallet_address, wallet_alias, pnl_1d, pnl_7d, pnl_30d,
       row_number() OVER (ORDER BY pnl_30d DESC NULLS FIRST, wallet_address) AS sort_position
FROM ({{trailing_results}}) JOIN ({{latest_alias}}) USING (wallet_address)
