SELECT message_id, ingest_seq, embed_pos,
       try_cast(replace(sold_percent, ',', '') AS DECIMAL(5, 2)) AS sold_percent
FROM ({{history_embeds}}) WHERE skip_reason IS NULL
