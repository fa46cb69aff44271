SELECT message_id, ingest_seq, embed_pos, ticker
FROM ({{history_embeds}}) WHERE skip_reason IS NULL
