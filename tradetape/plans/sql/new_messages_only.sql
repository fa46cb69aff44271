SELECT message_id, stage_id
FROM ({{staged_verdicts}}) ANTI JOIN wallet_transactions USING (message_id) WHERE verdict = 'valid'
