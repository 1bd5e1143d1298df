-- Pairs that differ or hold any NULL, two NULLs included.
SELECT order_id, column_name, production, uat, coalesce(production <> uat, true) AS differs
FROM comparison_cells
