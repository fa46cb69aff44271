-- The staged trades, judged and converted.
WITH candidates AS (
    SELECT *, replace(replace(market_cap, 'K', '000'), 'M', '000000') AS cap_text FROM staged_trades
)
SELECT * FROM ({{candidate_verdicts}})
