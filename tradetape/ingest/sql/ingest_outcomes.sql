WITH verdicts AS ({{history_verdicts}})
SELECT * FROM ({{verdict_outcomes}})
