-- Handling times compared after trimming trailing zeros of each fraction ending an '@'-part.
WITH n AS (
    SELECT order_id, production, uat,
           array_to_string(list_transform(string_split(production, '@'),
               lambda p: regexp_replace(regexp_replace(p, '[.]0+$', ''), '([.][0-9]*[1-9])0+$', '\1')), '@') AS production_normalized,
           array_to_string(list_transform(string_split(uat, '@'),
               lambda p: regexp_replace(regexp_replace(p, '[.]0+$', ''), '([.][0-9]*[1-9])0+$', '\1')), '@') AS uat_normalized
    FROM comparison_cells WHERE column_name = 'handlingTime'
)
SELECT *, production_normalized = uat_normalized AS are_equal FROM n
