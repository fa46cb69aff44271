SELECT stage_id, missing_fields FROM ({{staged_verdicts}}) WHERE verdict = 'missing_fields'
