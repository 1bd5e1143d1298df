-- Values compared after deleting every character outside U+0000-U+007F.
WITH n AS (
    SELECT order_id, column_name,
           regexp_replace(production, '[^\x00-\x7F]', '', 'g') AS production_normalized,
           regexp_replace(uat, '[^\x00-\x7F]', '', 'g') AS uat_normalized
    FROM comparison_cells
)
SELECT *, production_normalized = uat_normalized AS is_equal FROM n
