SELECT stage_id, action, amount_sol, amount_usd, market_cap, sold_percent, pnl FROM staged_trades
WHERE stage_id IN (SELECT stage_id FROM ({{staged_verdicts}}) WHERE verdict = 'out_of_range')
