SELECT stage_id, s.ticker, v.ticker AS stored_ticker
FROM staged_trades s JOIN ({{staged_verdicts}}) v USING (stage_id) WHERE verdict = 'valid'
