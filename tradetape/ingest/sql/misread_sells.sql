WITH trades AS (
    SELECT wallet_address, amount_sol, action,
           CASE WHEN regexp_matches(description, '^[^A-Za-z0-9]*SELL ') THEN 'SELL' ELSE action END
               AS meant
    FROM ({{history_verdicts}}) WHERE is_first
)
SELECT wallet_address, count(*) AS trades, count(*) FILTER (action <> meant) AS misread_sells,
       sum(amount_sol) FILTER (action <> meant) AS misread_sol,
       sum(CASE action WHEN 'SELL' THEN amount_sol ELSE -amount_sol END) AS stored_net_sol,
       sum(CASE meant WHEN 'SELL' THEN amount_sol ELSE -amount_sol END) AS true_net_sol
FROM trades GROUP BY wallet_address HAVING misread_sells > 0
