WITH judged AS ({{staged_verdicts}})
SELECT stage_id, verdict, missing_fields, ticker, amount_sol, amount_usd, market_cap, sold_percent, pnl
FROM judged WHERE verdict = 'valid'
UNION ALL BY NAME
SELECT stage_id, verdict, missing_fields FROM judged WHERE verdict <> 'valid'
