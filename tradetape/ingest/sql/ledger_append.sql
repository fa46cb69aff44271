WITH offered AS (
    SELECT * FROM ({{staged_verdicts}}) WHERE verdict = 'valid'
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY stage_id) = 1
)
SELECT *, timestamp::DATE AS trade_date, false AS added FROM ({{stored_trades}})
UNION ALL
SELECT message_id, timestamp, wallet_address, wallet_alias, contract_address, ticker, action,
       amount_sol, amount_usd, market_cap, sold_percent, pnl, timestamp::DATE, true
FROM offered ANTI JOIN wallet_transactions USING (message_id)
