SELECT *, round(net_sol, 2) AS shown FROM ({{net_flow}})
