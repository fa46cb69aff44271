SELECT message_id, ingest_seq, embed_pos, own_ticker AS ticker
FROM ({{history_embeds}}) WHERE skip_reason IS NULL
