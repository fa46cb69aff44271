WITH messages AS (
    SELECT channel_id, message_id, make_timestamp(epoch_us(min(created_at))) AS posted,
           row_number() OVER (PARTITION BY channel_id ORDER BY message_id) AS place
    FROM message_history JOIN channels USING (channel_id)
    WHERE watched GROUP BY channel_id, message_id
),
missed AS (
    SELECT *, place - row_number() OVER (PARTITION BY channel_id ORDER BY message_id) AS gap
    FROM messages ANTI JOIN live_messages USING (message_id)
)
SELECT channel_id, min(message_id) AS first_message_id, max(message_id) AS last_message_id,
       count(*) AS missed_messages, min(posted) AS started_at, max(posted) AS ended_at
FROM missed GROUP BY channel_id, gap
