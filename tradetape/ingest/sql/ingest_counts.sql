WITH deliveries AS (
    SELECT source, channel_id, message_id, ingest_seq, coalesce(len(embeds), 0) AS size,
           count(*) AS copies
    FROM (SELECT 'history' AS source, * FROM message_history
          UNION ALL SELECT 'live', * FROM live_messages)
    GROUP BY ALL
),
listed AS (
    SELECT unnest(['history', 'live']) AS source, channel_id FROM channels
    UNION SELECT source, channel_id FROM deliveries
)
SELECT source, channel_id, channel_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(message_id) AS deliveries, count(DISTINCT message_id) AS messages,
       coalesce(sum(size), 0)::BIGINT AS embeds_seen, count(*) FILTER (size = 0) AS empty_deliveries
FROM listed LEFT JOIN channels USING (channel_id) LEFT JOIN deliveries USING (source, channel_id)
GROUP BY ALL
