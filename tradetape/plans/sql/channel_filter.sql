SELECT message_id, ingest_seq, channel_id, author_id
FROM message_history JOIN channels USING (channel_id) WHERE watched
