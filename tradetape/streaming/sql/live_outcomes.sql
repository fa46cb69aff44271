WITH verdicts AS ({{live_verdicts}})
SELECT * FROM ({{verdict_outcomes}})
