-- An expression: 100 * (sol_sold - sol_bought) / sol_bought to two places. It divides integers,
-- because DuckDB divides decimals as doubles.
round((((sol_sold - sol_bought) * 1000000)::HUGEINT * 100000
       // nullif((sol_bought * 1000000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(38, 2)
