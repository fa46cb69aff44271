-- The embeds of the watched channels' history as a backfill judges them.
WITH messages AS (
    SELECT * FROM message_history WHERE channel_id IN (SELECT channel_id FROM channels WHERE watched)
)
SELECT * FROM ({{backfill_verdicts}})
