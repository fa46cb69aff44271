SELECT wallet_address, buys, sells, sol_bought, sol_sold FROM ({{wallet_totals}})
