SELECT * FROM ({{ledger_rows}}) WHERE timestamp >= '2024-01-01'
