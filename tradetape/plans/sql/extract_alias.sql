SELECT message_id, ingest_seq, embed_pos, wallet_alias
FROM ({{history_embeds}}) WHERE skip_reason IS NULL
