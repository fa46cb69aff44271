WITH arrivals AS (
    SELECT channel_id, make_timestamp(micros)::DATE AS message_date,
           ingest_seq > min(ingest_seq) OVER (PARTITION BY message_id) AS again,
           greatest(0, max(micros) OVER (PARTITION BY channel_id ORDER BY ingest_seq
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - micros) AS lateness
    FROM (SELECT DISTINCT channel_id, message_id, ingest_seq, epoch_us(created_at) AS micros
          FROM live_messages)
)
SELECT channel_id, message_date, count(*) AS deliveries, count(*) FILTER (again) AS redeliveries,
       count(*) FILTER (NOT again AND lateness > 600000000) AS late_messages,
       max(lateness) FILTER (NOT again) // 1000000 AS max_late_seconds
FROM arrivals GROUP BY ALL
