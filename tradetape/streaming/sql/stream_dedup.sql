SELECT message_id, count(*) AS times_received, 1::BIGINT AS times_stored
FROM live_messages JOIN ({{live_trades}}) USING (message_id) GROUP BY message_id
