WITH heard AS ({{live_trades}})
SELECT *, 'live' AS source FROM heard
UNION ALL
SELECT *, 'history' FROM ({{history_trades}}) ANTI JOIN heard USING (message_id)
