-- Leg lists compared without trailing pipes and without '.000000' ending any token.
WITH n AS (
    SELECT order_id, column_name, production, uat,
           CASE WHEN column_name = 'legDetails' THEN array_to_string(list_transform(
               string_split(regexp_replace(production, '[|]+$', ''), '|'), lambda t: regexp_replace(t, '[.]0{6}$', '')), '|')
               ELSE production END AS production_normalized,
           CASE WHEN column_name = 'legDetails' THEN array_to_string(list_transform(
               string_split(regexp_replace(uat, '[|]+$', ''), '|'), lambda t: regexp_replace(t, '[.]0{6}$', '')), '|')
               ELSE uat END AS uat_normalized
    FROM comparison_cells
)
SELECT *, production_normalized = uat_normalized AS is_equal FROM n
