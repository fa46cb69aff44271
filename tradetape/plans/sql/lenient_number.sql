SELECT stage_id,
       CASE WHEN regexp_full_match(sol, number_form) THEN amount_sol END AS amount_sol,
       CASE WHEN regexp_full_match(usd, number_form) THEN amount_usd END AS amount_usd,
       CASE WHEN regexp_full_match(share, number_form) THEN sold_percent END AS sold_percent,
       CASE WHEN regexp_full_match(profit, number_form) THEN pnl END AS pnl
FROM ({{staged_verdicts}})
