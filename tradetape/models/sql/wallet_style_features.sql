-- The features that wallets are segmented by.
SELECT wallet_address, ln(count(*)) AS log_trades, ln(1 + avg(abs(amount_sol))) AS log_size,
       avg((action = 'BUY')::INT) AS buy_share,
       coalesce(avg(coalesce(pnl > 0, false)::INT) FILTER (action = 'SELL'), 0) AS win_share
FROM wallet_transactions GROUP BY wallet_address
