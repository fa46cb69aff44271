-- The trades that the listener puts in an empty ledger.
SELECT message_id, timestamp, wallet_address, wallet_alias, contract_address, ticker, action,
       amount_sol, amount_usd, market_cap, sold_percent, pnl
FROM ({{live_verdicts}}) WHERE is_first
