WITH batch AS (
    WITH messages AS (
        SELECT * FROM live_messages
        WHERE channel_id IN (SELECT channel_id FROM channels WHERE watched)
    )
    SELECT * FROM ({{backfill_verdicts}}) WHERE is_first
),
heard AS (SELECT * FROM ({{live_verdicts}}) WHERE is_first)
SELECT message_id,
       CASE WHEN l.embed_pos IS NULL THEN 'only_backfill'
            WHEN b.embed_pos IS NULL THEN 'only_live'
            WHEN b.ingest_seq <> l.ingest_seq OR b.embed_pos <> l.embed_pos THEN 'other_embed'
            WHEN b.market_cap IS DISTINCT FROM l.market_cap THEN 'market_cap'
       END AS difference,
       b.embed_pos AS backfill_embed_pos, l.embed_pos AS live_embed_pos,
       b.market_cap AS backfill_market_cap, l.market_cap AS live_market_cap
FROM batch b FULL JOIN heard l USING (message_id)
WHERE difference IS NOT NULL
