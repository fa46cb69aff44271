SELECT contract_address, date_trunc('hour', timestamp) AS hour_start,
       first(true_cap ORDER BY timestamp, message_id) AS open_cap, max(true_cap) AS high_cap,
       min(true_cap) AS low_cap, last(true_cap ORDER BY timestamp, message_id) AS close_cap,
       count(*) AS buys, sum(amount_sol) AS sol_bought
FROM ({{trades_with_true_cap}}) WHERE action = 'BUY' AND true_cap IS NOT NULL
GROUP BY ALL
