-- Leg lists compared as sorted token lists with integer tokens padded to six decimals.
WITH n AS (
    SELECT order_id, column_name, production, uat,
           CASE WHEN column_name = 'legDetails' THEN array_to_string(list_sort(list_transform(
               string_split(production, '|'), lambda t: CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN t || '.000000' ELSE t END)), '|')
               ELSE production END AS production_normalized,
           CASE WHEN column_name = 'legDetails' THEN array_to_string(list_sort(list_transform(
               string_split(uat, '|'), lambda t: CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN t || '.000000' ELSE t END)), '|')
               ELSE uat END AS uat_normalized
    FROM comparison_cells
)
SELECT *, production_normalized = uat_normalized AS is_equal FROM n
