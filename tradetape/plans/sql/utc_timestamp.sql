SELECT message_id, ingest_seq, make_timestamp(epoch_us(created_at)) AS timestamp
FROM message_history
