-- The trades that a backfill puts in an empty ledger, with their properly scaled market cap.
WITH shown AS (
    SELECT *, regexp_extract(description, '\*\*MC\*\*: \$([0-9]+\.[0-9]+)([KMB]?)',
                             ['digits', 'suffix']) AS written
    FROM ({{history_verdicts}}) WHERE is_first
)
SELECT *, try(round(written.digits::DECIMAL(38, 14) * CASE written.suffix
              WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END,
              2)::DECIMAL(20, 2)) AS true_cap
FROM shown
