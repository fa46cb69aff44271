SELECT message_id, ingest_seq, embed_pos,
       try_cast(replace(amount_sol, ',', '') AS DECIMAL(12, 6)) AS amount_sol
FROM ({{history_embeds}}) WHERE skip_reason IS NULL
