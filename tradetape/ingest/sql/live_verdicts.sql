-- The embeds of the live feed as the listener judges them. is_first marks each message's earliest
-- valid embed.
WITH messages AS (
    SELECT m.* FROM live_messages m JOIN channels c USING (channel_id)
    WHERE c.watched AND m.author_id <> c.listener_id
),
candidates AS (SELECT *, market_cap AS cap_text FROM ({{embed_candidates}})),
alone AS (SELECT * REPLACE (coalesce(skip_reason, verdict) AS verdict) FROM ({{candidate_verdicts}})),
stops AS (
    SELECT message_id, ingest_seq, min(embed_pos) AS stop_pos
    FROM alone WHERE verdict IN ('excluded', 'malformed_number') GROUP BY ALL
),
judged AS (
    SELECT * REPLACE (CASE WHEN embed_pos > stop_pos AND verdict <> 'empty_description'
                           THEN 'cut_off' ELSE verdict END AS verdict)
    FROM alone LEFT JOIN stops USING (message_id, ingest_seq)
)
SELECT *, verdict = 'valid'
          AND row_number() OVER (PARTITION BY message_id, verdict ORDER BY ingest_seq, embed_pos) = 1
          AS is_first
FROM judged
