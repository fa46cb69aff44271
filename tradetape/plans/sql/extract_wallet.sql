SELECT message_id, ingest_seq, embed_pos, wallet_address
FROM ({{history_embeds}}) WHERE skip_reason IS NULL
