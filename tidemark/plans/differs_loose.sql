-- Pairs that differ after lower-casing and stripping outer U+0020 spaces.
SELECT order_id, column_name, production, uat,
       lower(trim(production, ' ')) IS DISTINCT FROM lower(trim(uat, ' ')) AS differs
FROM comparison_cells
