-- Leg details compared after removing a final '.' followed only by zeros.
WITH n AS (
    SELECT order_id, column_name, production, uat,
           CASE WHEN column_name = 'legDetails' THEN regexp_replace(production, '[.]0+$', '') ELSE production END AS production_normalized,
           CASE WHEN column_name = 'legDetails' THEN regexp_replace(uat, '[.]0+$', '') ELSE uat END AS uat_normalized
    FROM comparison_cells
)
SELECT *, production_normalized = uat_normalized AS is_equal FROM n
