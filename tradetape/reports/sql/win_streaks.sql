WITH marked AS (
    SELECT *, coalesce(pnl > 0, false) AS won,
           row_number() OVER (PARTITION BY wallet_address ORDER BY seq)
               - row_number() OVER (PARTITION BY wallet_address, won ORDER BY seq) AS run
    FROM ({{ledger_flows}}) WHERE action = 'SELL'
),
streaks AS (SELECT wallet_address, won, run, count(*) AS size, max(seq) AS ends FROM marked GROUP BY ALL)
SELECT wallet_address, sum(size)::BIGINT AS sells,
       coalesce(max(size) FILTER (won), 0) AS longest_win_streak,
       coalesce(max(size) FILTER (NOT won), 0) AS longest_miss_streak,
       arg_max(CASE WHEN won THEN size ELSE -size END, ends) AS current_streak
FROM streaks GROUP BY wallet_address
