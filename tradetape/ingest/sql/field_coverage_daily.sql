WITH fields AS (
    SELECT timestamp::DATE AS alert_date, action,
           unnest(['action', 'wallet_address', 'wallet_alias', 'contract_address', 'ticker',
                   'amount_sol', 'amount_usd', 'market_cap', 'sold_percent', 'pnl']) AS field,
           unnest([action, wallet_address, wallet_alias, contract_address, ticker,
                   amount_sol, amount_usd, market_cap, sold_percent, pnl]) AS content
    FROM ({{extract_trades}}) WHERE skip_reason IS NULL
),
marked AS (
    SELECT *, CASE WHEN field = 'market_cap' THEN action = 'BUY'
                   WHEN field IN ('sold_percent', 'pnl') THEN action = 'SELL'
                   ELSE true END AS due
    FROM fields
),
daily AS (
    SELECT alert_date, field, count(*) FILTER (due) AS expected, count(content) FILTER (due) AS found
    FROM marked GROUP BY ALL
)
SELECT *, found / nullif(expected, 0) AS coverage,
       (SELECT sum(p.found) / nullif(sum(p.expected), 0) FROM daily p
        WHERE p.field = d.field AND d.alert_date - p.alert_date BETWEEN 1 AND 7) AS prior_coverage
FROM daily d
