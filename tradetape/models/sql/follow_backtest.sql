WITH opened AS (
    SELECT *, date_trunc('week', entered_at)::DATE AS week_start
    FROM ({{position_totals}}) WHERE buys > 0
),
records AS (
    SELECT wallet_address, week_start, count(DISTINCT message_id) AS total_sells,
           count(DISTINCT message_id) FILTER (pnl > 0) AS successful_sells,
           round((successful_sells * 100000 // nullif(total_sells, 0)) * 0.001, 2) AS win_rate
    FROM (SELECT DISTINCT wallet_address, week_start FROM opened)
    JOIN wallet_transactions USING (wallet_address)
    WHERE action = 'SELL' AND timestamp < week_start GROUP BY wallet_address, week_start
),
weeks AS (
    SELECT week_start, coalesce(total_sells >= 10 AND win_rate >= 60, false) AS followed,
           count(DISTINCT wallet_address) AS wallets, count(*) AS positions,
           count(*) FILTER (net_sol > 0) AS winning_positions,
           sum(sol_bought) AS sol_bought, sum(sol_sold) AS sol_sold
    FROM opened LEFT JOIN records USING (wallet_address, week_start) GROUP BY ALL
)
SELECT *, {{rounded_roi}} AS roi_percentage FROM weeks
