SELECT *, CASE WHEN message_id >= (
               SELECT min(message_id) FROM message_history JOIN channels USING (channel_id)
               WHERE watched AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
           ) THEN 1 ELSE 2 END AS load_run
FROM ({{history_trades}})
