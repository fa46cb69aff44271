SELECT timestamp::DATE AS trade_date, count(*) AS trades, min(timestamp) AS first_at
FROM ({{live_trades}}) GROUP BY ALL
