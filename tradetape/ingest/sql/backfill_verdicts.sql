-- The embeds of the relation "messages" as a backfill judges them. is_first marks each message's
-- earliest valid embed.
WITH candidates AS (
    SELECT *, replace(replace(market_cap, 'K', '000'), 'M', '000000') AS cap_text
    FROM ({{embed_candidates}})
),
judged AS (SELECT * REPLACE (coalesce(skip_reason, verdict) AS verdict) FROM ({{candidate_verdicts}}))
SELECT *, verdict = 'valid'
          AND row_number() OVER (PARTITION BY message_id, verdict ORDER BY ingest_seq, embed_pos) = 1
          AS is_first
FROM judged
