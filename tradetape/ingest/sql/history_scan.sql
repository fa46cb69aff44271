SELECT line_id, CASE WHEN message_id IS NULL THEN 'corrupt' ELSE 'ok' END AS status,
       message_id, channel_id, author_id, make_timestamp(epoch_us(created_at)) AS created_at,
       len(embeds)::INT AS embed_count, embeds[1].description AS first_description
FROM message_lines LEFT JOIN ({{exported_messages}}) ON line_id = ingest_seq
