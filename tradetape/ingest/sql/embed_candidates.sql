-- One candidate trade per embed of each distinct row of the relation "messages".
WITH deliveries AS (SELECT DISTINCT * FROM messages),
embeds AS (
    SELECT * EXCLUDE (embeds), (generate_subscripts(embeds, 1) - 1)::INT AS embed_pos,
           unnest(embeds).description AS description
    FROM deliveries WHERE len(embeds) > 0
    UNION ALL
    SELECT * EXCLUDE (embeds), -1, NULL FROM deliveries WHERE coalesce(len(embeds), 0) = 0
),
screened AS (
    SELECT *,
           CASE WHEN embed_pos < 0 THEN 'no_embeds'
                WHEN coalesce(description, '') = '' THEN 'empty_description'
                WHEN regexp_matches(upper(description), 'TRANSFER|CLOSE TOKEN ACCOUNT|BUY USDC')
                    THEN 'excluded'
           END AS skip_reason,
           CASE WHEN skip_reason IS NULL THEN description END AS alert
    FROM embeds
)
SELECT message_id, ingest_seq, embed_pos, description, skip_reason,
       make_timestamp(epoch_us(created_at)) AS timestamp,
       nullif(regexp_extract(alert, '`([A-Za-z0-9]{25,})`', 1), '') AS wallet_address,
       nullif(regexp_extract(alert, '\*\*([^\n]*?)\*\*', 1), '') AS wallet_alias,
       nullif(regexp_extract(alert, '`([A-Za-z0-9]{25,})`\n\n\[TX\]', 1), '') AS contract_address,
       nullif(regexp_extract(alert, '🔗 \*\*#([A-Za-z0-9]+)\*\*', 1), '') AS own_ticker,
       coalesce(own_ticker, contract_address) AS ticker,
       CASE WHEN contains(alert, 'BUY') THEN 'BUY' WHEN contains(alert, 'SELL') THEN 'SELL' END
           AS action,
       nullif(regexp_extract(alert, '\*\*([0-9,]+\.?[0-9]*)\*\* \*\*\[SOL\]', 1), '') AS amount_sol,
       nullif(regexp_extract(alert, '\(\$([0-9,]+\.[0-9]+)\)', 1), '') AS amount_usd,
       nullif(regexp_extract(alert, '\*\*MC\*\*: \$([0-9]+\.[0-9]+[KM]?)', 1), '') AS market_cap,
       nullif(regexp_extract(alert, '➖Sold: ([0-9]+)%', 1), '') AS sold_percent,
       nullif(regexp_extract(alert, '📈PnL: \*\*([0-9.+-]+)\*\* SOL', 1), '') AS pnl
FROM screened
