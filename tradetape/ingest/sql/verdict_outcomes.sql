-- The outcome of offering each embed of the relation "verdicts" to the ledger.
SELECT message_id, ingest_seq, embed_pos,
       CASE WHEN verdict <> 'valid' THEN verdict
            WHEN is_first AND NOT EXISTS (
                SELECT 1 FROM wallet_transactions w WHERE w.message_id = v.message_id) THEN 'saved'
            ELSE 'duplicate'
       END AS outcome,
       CASE WHEN verdict = 'missing_fields' THEN missing_fields END AS missing_fields
FROM verdicts v
