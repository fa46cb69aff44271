WITH written AS (
    SELECT stage_id, market_cap,
           regexp_extract(replace(market_cap, ',', ''), '^([+-]?[0-9]*\.?[0-9]*)([KM]?)$',
                          ['digits', 'suffix']) AS part
    FROM staged_trades
)
SELECT stage_id, w.market_cap, v.market_cap AS backfill_cap,
       CASE WHEN part.suffix = '' THEN try_cast(part.digits AS DECIMAL(20, 2)) END AS live_cap,
       try(round(part.digits::DECIMAL(38, 12) * CASE part.suffix
           WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END, 2)::DECIMAL(20, 2)) AS scaled_cap
FROM written w JOIN ({{staged_verdicts}}) v USING (stage_id)
