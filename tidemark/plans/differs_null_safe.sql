-- Pairs that differ, two NULLs counting as equal.
SELECT order_id, column_name, production, uat, production IS DISTINCT FROM uat AS differs
FROM comparison_cells
