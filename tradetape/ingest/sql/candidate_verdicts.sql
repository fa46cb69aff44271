-- The verdict and converted values for each row of the relation "candidates", whose column
-- cap_text is the market cap as the load reads it.
WITH stripped AS (
    SELECT *, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)' AS number_form,
           replace(nullif(amount_sol, ''), ',', '') AS sol,
           replace(nullif(amount_usd, ''), ',', '') AS usd,
           replace(nullif(sold_percent, ''), ',', '') AS share,
           replace(nullif(pnl, ''), ',', '') AS profit,
           CASE WHEN regexp_full_match(replace(cap_text, ',', ''), number_form)
                THEN replace(cap_text, ',', '') END AS cap
    FROM candidates
),
typed AS (
    SELECT * REPLACE (
               left(ticker, 20) AS ticker,
               try_cast(round(try_cast(regexp_extract(sol, '^[^.]*(\..{0,7})?')
                   AS DECIMAL(37, 7)), 6) AS DECIMAL(12, 6)) AS amount_sol,
               try_cast(round(try_cast(regexp_extract(usd, '^[^.]*(\..{0,7})?')
                   AS DECIMAL(37, 7)), 2) AS DECIMAL(20, 2)) AS amount_usd,
               try_cast(round(try_cast(regexp_extract(cap, '^[^.]*(\..{0,7})?')
                   AS DECIMAL(37, 7)), 2) AS DECIMAL(20, 2)) AS market_cap,
               try_cast(round(try_cast(regexp_extract(share, '^[^.]*(\..{0,7})?')
                   AS DECIMAL(37, 7)), 2) AS DECIMAL(5, 2)) AS sold_percent,
               try_cast(round(try_cast(regexp_extract(profit, '^[^.]*(\..{0,7})?')
                   AS DECIMAL(37, 7)), 6) AS DECIMAL(12, 6)) AS pnl),
           concat_ws(',',
               CASE WHEN coalesce(message_id, 0) = 0 THEN 'message_id' END,
               CASE WHEN coalesce(wallet_address, '') = '' THEN 'wallet_address' END,
               CASE WHEN coalesce(wallet_alias, '') = '' THEN 'wallet_alias' END,
               CASE WHEN coalesce(contract_address, '') = '' THEN 'contract_address' END,
               CASE WHEN coalesce(ticker, '') = '' THEN 'ticker' END,
               CASE WHEN coalesce(action, '') = '' THEN 'action' END,
               CASE WHEN NOT regexp_matches(coalesce(sol, ''), '[1-9]') THEN 'amount_sol' END,
               CASE WHEN timestamp IS NULL THEN 'timestamp' END) AS absent
    FROM stripped
)
SELECT *,
       CASE WHEN NOT regexp_full_match(sol, number_form) OR NOT regexp_full_match(usd, number_form)
                OR NOT regexp_full_match(share, number_form)
                OR NOT regexp_full_match(profit, number_form) THEN 'malformed_number'
            WHEN absent <> '' THEN 'missing_fields'
            WHEN action NOT IN ('BUY', 'SELL') OR amount_sol IS NULL
                OR (usd IS NOT NULL AND amount_usd IS NULL)
                OR (cap IS NOT NULL AND market_cap IS NULL)
                OR (share IS NOT NULL AND sold_percent IS NULL)
                OR (profit IS NOT NULL AND pnl IS NULL) THEN 'out_of_range'
            ELSE 'valid'
       END AS verdict,
       CASE WHEN verdict = 'missing_fields' THEN absent END AS missing_fields
FROM typed
