-- Every embed of the history's distinct rows, as a candidate trade.
WITH messages AS (SELECT * FROM message_history)
SELECT * FROM ({{embed_candidates}})
