WITH scored AS (
    SELECT wallet_address, wallet_alias, successful_sells, total_sells,
           round((successful_sells * 100000 // nullif(total_sells, 0)) * 0.001, 2)::DECIMAL(38, 2)
               AS win_rate,
           round(((sol_bought * 1000000)::HUGEINT // (1000 * greatest(buys, 1)))::BIGINT * 0.001,
                 2)::DECIMAL(38, 2) AS avg_buy_amount_sol,
           round(sol_bought, 2) AS total_sol_bought, round(sol_sold, 2) AS total_sol_sold,
           round(sol_sold - sol_bought, 2) AS total_sol_gain, total_contracts_traded,
           {{rounded_roi}} AS roi_percentage
    FROM ({{wallet_totals}}) WHERE sells > 0
)
SELECT *, row_number() OVER (ORDER BY roi_percentage DESC NULLS FIRST, wallet_address) AS sort_position
FROM scored
