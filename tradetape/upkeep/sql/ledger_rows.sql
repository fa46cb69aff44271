-- The ledger's 13 columns.
SELECT id, message_id, timestamp, wallet_address, wallet_alias, contract_address, ticker, action,
       amount_sol, amount_usd, market_cap, sold_percent, pnl
FROM wallet_transactions
