SELECT trade_date, count(*) AS trades, count(*) AS distinct_uuids
FROM ({{ledger_projection}}) GROUP BY trade_date
