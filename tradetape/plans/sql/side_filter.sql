SELECT * FROM ({{ledger_rows}}) WHERE action = 'SELL'
