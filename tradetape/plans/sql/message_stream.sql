WITH message_history AS (SELECT * FROM live_messages)
SELECT * FROM ({{extract_trades}})
