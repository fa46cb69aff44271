SELECT wallet_address, sol_sold - sol_bought AS net_sol FROM ({{wallet_totals}})
