-- The ledger with what each row paid and received, and its place in the order of trades.
SELECT *, CASE WHEN action = 'BUY' THEN amount_sol ELSE 0 END AS paid,
       CASE WHEN action = 'SELL' THEN amount_sol ELSE 0 END AS received,
       received - paid AS flow,
       row_number() OVER (ORDER BY timestamp, message_id NULLS FIRST, id) AS seq
FROM wallet_transactions
