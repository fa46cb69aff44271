WITH messages AS (SELECT * FROM message_history)
SELECT message_id, ingest_seq, embed_pos, timestamp, wallet_address, wallet_alias, contract_address,
       ticker, action, amount_sol, amount_usd, market_cap, sold_percent, pnl, skip_reason
FROM ({{embed_candidates}})
