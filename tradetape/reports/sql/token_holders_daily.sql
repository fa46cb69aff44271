WITH spans AS ({{holding_spans}}),
days AS (
    SELECT DISTINCT contract_address, unnest([opened_at, closed_at])::DATE AS trade_date FROM spans
)
SELECT contract_address, trade_date, count(*) FILTER (opened_at::DATE = trade_date) AS opened,
       count(*) FILTER (closed_at::DATE = trade_date) AS closed,
       count(*) FILTER (opened_at::DATE <= trade_date
                        AND coalesce(closed_at::DATE > trade_date, true)) AS holders
FROM days JOIN spans USING (contract_address) WHERE trade_date IS NOT NULL GROUP BY ALL
