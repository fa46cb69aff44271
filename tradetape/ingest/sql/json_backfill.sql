WITH messages AS ({{exported_messages}})
SELECT message_id, timestamp, wallet_address, wallet_alias, contract_address, ticker, action,
       amount_sol, amount_usd, market_cap, sold_percent, pnl, ingest_seq AS line_id
FROM ({{backfill_verdicts}}) WHERE is_first
