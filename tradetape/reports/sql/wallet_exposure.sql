WITH spans AS ({{holding_spans}}),
moments AS (
    SELECT wallet_address, moment, count(*) AS holdings,
           count(*) FILTER (closed_at IS NULL) AS held_now,
           count(*) FILTER (opened_at <= moment AND coalesce(closed_at > moment, true)) AS held
    FROM (SELECT DISTINCT wallet_address, opened_at AS moment FROM spans)
    JOIN spans USING (wallet_address) GROUP BY ALL
)
SELECT wallet_address, holdings, held_now, held AS peak_held, moment AS peak_at FROM moments
QUALIFY row_number() OVER (PARTITION BY wallet_address ORDER BY held DESC, moment) = 1
