SELECT *, timestamp::DATE AS trade_date FROM ({{ledger_rows}}) WHERE timestamp >= '2024-01-24'
