SELECT wallet_address, wallet_alias, count(*) AS pairs, count(DISTINCT contract_address) AS contracts,
       min(hold_time_seconds) AS min_hold_seconds, max(hold_time_seconds) AS max_hold_seconds,
       avg(micros) / 1000000 AS mean_hold_seconds
FROM ({{hold_pairs}}) JOIN ({{latest_alias}}) USING (wallet_address)
GROUP BY ALL
