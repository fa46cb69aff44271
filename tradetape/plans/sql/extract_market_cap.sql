SELECT message_id, ingest_seq, embed_pos, market_cap
FROM ({{history_embeds}}) WHERE skip_reason IS NULL
