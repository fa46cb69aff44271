WITH held AS (
    SELECT first(true_cap ORDER BY timestamp, message_id) FILTER (action = 'BUY') AS entry_cap,
           sum(amount_sol) FILTER (action = 'BUY') AS paid,
           coalesce(sum(amount_sol) FILTER (action = 'SELL'), 0) AS received
    FROM ({{trades_with_true_cap}}) GROUP BY wallet_address, contract_address
),
bands AS (
    SELECT coalesce(list_max([(10 ** n)::BIGINT FOR n IN range(18) IF (10 ** n)::BIGINT <= entry_cap]), 0)
               AS cap_floor,
           count(*) AS positions, count(*) FILTER (received > paid) AS winning_positions,
           sum(paid) AS sol_bought, sum(received) AS sol_sold
    FROM held WHERE paid IS NOT NULL GROUP BY ALL
)
SELECT *, {{rounded_roi}} AS roi_percentage FROM bands
