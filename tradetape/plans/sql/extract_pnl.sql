SELECT message_id, ingest_seq, embed_pos,
       try_cast(replace(pnl, ',', '') AS DECIMAL(12, 6)) AS pnl
FROM ({{history_embeds}}) WHERE skip_reason IS NULL
