SELECT message_id, ingest_seq, embed_pos, contract_address
FROM ({{history_embeds}}) WHERE skip_reason IS NULL
