WITH counted AS (SELECT *, count(message_id) OVER (PARTITION BY message_id) AS uses FROM wallet_transactions),
rules AS (
    SELECT unnest(['no_message_id', 'repeated_message_id', 'bad_action', 'amount_not_positive',
                   'wallet_is_contract', 'numeric_alias', 'fallback_ticker', 'buy_with_sell_fields',
                   'sell_with_market_cap', 'sell_without_pnl', 'percent_out_of_range']) AS rule
)
SELECT rule, count(id) AS flagged_rows, count(DISTINCT wallet_address) AS flagged_wallets
FROM rules LEFT JOIN counted ON CASE rule
    WHEN 'no_message_id' THEN message_id IS NULL
    WHEN 'repeated_message_id' THEN uses > 1
    WHEN 'bad_action' THEN action <> 'BUY' AND action <> 'SELL'
    WHEN 'amount_not_positive' THEN amount_sol <= 0
    WHEN 'wallet_is_contract' THEN wallet_address = contract_address
    WHEN 'numeric_alias' THEN regexp_full_match(wallet_alias, '[0-9,.]+')
    WHEN 'fallback_ticker' THEN ticker = contract_address[1:20]
    WHEN 'buy_with_sell_fields' THEN action = 'BUY' AND coalesce(sold_percent, pnl) IS NOT NULL
    WHEN 'sell_with_market_cap' THEN action = 'SELL' AND market_cap IS NOT NULL
    WHEN 'sell_without_pnl' THEN action = 'SELL' AND pnl IS NULL
    WHEN 'percent_out_of_range' THEN NOT (sold_percent > 0 AND sold_percent <= 100)
END
GROUP BY rule
