SELECT message_id, ingest_seq, embed_pos,
       try_cast(replace(amount_usd, ',', '') AS DECIMAL(20, 2)) AS amount_usd
FROM ({{history_embeds}}) WHERE skip_reason IS NULL
