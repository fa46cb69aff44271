WITH sells AS (
    SELECT wallet_address, pnl,
           CASE WHEN pnl IS NULL THEN try_cast(replace(
               regexp_extract(description, '[📈📉]PnL: \*\*([+-]?[0-9][0-9,]*\.?[0-9]*)\*\* SOL', 1),
               ',', '') AS DECIMAL(12, 6)) END AS recovered
    FROM ({{history_verdicts}}) WHERE is_first AND action = 'SELL'
)
SELECT wallet_address, count(*) AS sells, count(pnl) AS read_sells, coalesce(sum(pnl), 0) AS read_pnl,
       count(recovered) AS recovered_sells, coalesce(sum(recovered), 0) AS recovered_pnl,
       read_pnl + recovered_pnl AS corrected_pnl
FROM sells GROUP BY wallet_address
