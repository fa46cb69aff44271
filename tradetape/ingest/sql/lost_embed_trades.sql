WITH usable AS (SELECT * FROM ({{history_verdicts}}) WHERE verdict = 'valid')
SELECT v.message_id, v.embed_pos, kept.embed_pos AS kept_embed_pos, v.timestamp, v.wallet_address,
       v.contract_address, v.action, v.amount_sol
FROM usable v JOIN usable kept USING (message_id, ingest_seq)
WHERE kept.is_first AND NOT v.is_first AND NOT EXISTS (
    SELECT 1 FROM usable e
    WHERE e.message_id = v.message_id AND e.ingest_seq = v.ingest_seq AND e.embed_pos < v.embed_pos
      AND e.wallet_address = v.wallet_address AND e.contract_address = v.contract_address
      AND e.action = v.action AND e.amount_sol = v.amount_sol)
