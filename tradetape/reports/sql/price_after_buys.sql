WITH latest AS (
    SELECT trade_id AS id, token_quantity FROM trade_quantities
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY reading_id DESC) = 1
),
priced AS (
    SELECT *, amount_sol::DOUBLE / token_quantity::DOUBLE AS price,
           row_number() OVER (ORDER BY timestamp, message_id NULLS FIRST, id) AS seq
    FROM wallet_transactions JOIN latest USING (id)
    WHERE action IN ('BUY', 'SELL') AND amount_sol > 0 AND token_quantity > 0
),
buys AS (
    SELECT *, timestamp + to_minutes(horizon_minutes) AS horizon_end
    FROM (SELECT *, unnest([5, 60, 1440]) AS horizon_minutes FROM priced)
    WHERE action = 'BUY' AND sold_percent IS NULL AND pnl IS NULL
),
multiples AS (
    SELECT b.wallet_address, b.horizon_minutes, b.id,
           arg_max(t.price / b.price, t.seq)
               FILTER (horizon_end <= (SELECT max(timestamp) FROM wallet_transactions)) AS multiple
    FROM buys b LEFT JOIN priced t ON t.contract_address = b.contract_address
        AND t.timestamp > b.timestamp AND t.timestamp <= horizon_end
    GROUP BY b.wallet_address, b.horizon_minutes, b.id
)
SELECT wallet_address, horizon_minutes, count(*) AS buys, count(multiple) AS measured_buys,
       median(multiple) AS median_multiple
FROM multiples GROUP BY ALL
