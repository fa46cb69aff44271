-- The history's trades with their tokens; those that name any are numbered within their position.
WITH counted AS (
    SELECT *, nullif(try_cast(replace(regexp_extract(replace(description, '** **[SOL]', '!'),
              '\*\*([0-9,]+\.?[0-9]*)\*\* \*\*\[', 1), ',', '') AS DECIMAL(28, 6)), 0) AS tokens
    FROM ({{history_verdicts}}) WHERE is_first
)
SELECT wallet_address, contract_address, message_id, timestamp,
       if(regexp_matches(description, '^[^A-Za-z0-9]*SELL '), 'SELL', action) AS action, tokens,
       amount_sol::DOUBLE / tokens::DOUBLE AS price,
       row_number() OVER (PARTITION BY wallet_address, contract_address, tokens IS NULL
                          ORDER BY timestamp, message_id) AS n
FROM counted
