SELECT *, timestamp::DATE AS trade_date FROM ({{ledger_rows}})
