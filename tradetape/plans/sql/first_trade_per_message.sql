SELECT message_id, timestamp, wallet_address, wallet_alias, contract_address, ticker, action,
       amount_sol, amount_usd, market_cap, sold_percent, pnl, ingest_seq, embed_pos
FROM ({{history_verdicts}}) WHERE is_first
