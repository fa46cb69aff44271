SELECT message_id, ingest_seq, channel_id, author_id
FROM live_messages JOIN channels USING (channel_id) WHERE watched AND author_id <> listener_id
