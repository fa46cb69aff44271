SELECT message_id, timestamp, wallet_address, t.wallet_alias, contract_address, ticker, amount_sol,
       total_sells, win_rate
FROM ({{live_ingest}}) t JOIN ({{wallet_scorecard}}) USING (wallet_address)
WHERE added AND action = 'BUY' AND total_sells >= 10 AND win_rate >= 60
