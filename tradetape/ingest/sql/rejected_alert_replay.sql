WITH messages AS (
    SELECT * REPLACE ([{'description':
        regexp_replace(regexp_replace(regexp_replace(
            translate(replace(e.description, E'\r\n', E'\n'), '０１２３４５６７８９', '0123456789'),
            '`[^A-Za-z0-9`]*\[TX\]', E'`\n\n[TX]'),
            '^([^A-Za-z0-9]*)[Bb]uy ', '\1BUY '),
            '^([^A-Za-z0-9]*)[Ss]ell ', '\1SELL ')} FOR e IN embeds] AS embeds)
    FROM message_history WHERE channel_id IN (SELECT channel_id FROM channels WHERE watched)
)
SELECT message_id, timestamp, wallet_address, wallet_alias, contract_address, ticker, action,
       amount_sol, amount_usd, market_cap, sold_percent, pnl
FROM ({{backfill_verdicts}}) ANTI JOIN ({{history_trades}}) USING (message_id) WHERE is_first
