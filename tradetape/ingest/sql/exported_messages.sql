-- The lines of the export that are whole messages. ingest_seq is the line's id.
WITH objects AS (
    SELECT line_id, CASE WHEN json_valid(payload) THEN payload END AS line FROM message_lines
),
typed AS (
    SELECT line_id AS ingest_seq,
           [CASE WHEN json_type(line, name) = 'VARCHAR' AND regexp_full_match(line ->> name, '[0-9]+')
                 THEN try_cast(line ->> name AS BIGINT) END
            FOR name IN ['message_id', 'channel_id', 'author_id']] AS ids,
           CASE WHEN regexp_full_match(line ->> 'created_at',
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(line ->> 'created_at' AS TIMESTAMPTZ) END AS created_at,
           coalesce(json_type(line, 'embeds'), 'NULL') AS embeds_type,
           json_extract(line, '$.embeds[*]') AS items
    FROM objects
)
SELECT ids[1] AS message_id, ids[2] AS channel_id, ids[3] AS author_id, created_at,
       [{'description': item ->> 'description'} FOR item IN items] AS embeds, ingest_seq
FROM typed
WHERE list_count(ids) = 3 AND created_at IS NOT NULL AND embeds_type IN ('NULL', 'ARRAY')
  AND len([item FOR item IN items IF json_type(item) <> 'OBJECT'
           OR coalesce(json_type(item, 'description'), 'NULL') NOT IN ('NULL', 'VARCHAR')]) = 0
