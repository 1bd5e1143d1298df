-- Event ids held by two or more rows of one side, with distinct whole rows.
WITH sides AS (
    SELECT 'prod' AS side, * FROM prod_order_events
    UNION ALL
    SELECT 'uat' AS side, * FROM uat_order_events
), per_row AS (
    SELECT *, count(*) AS n
    FROM sides
    GROUP BY ALL
)
SELECT side, firm_roe_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (SELECT side, firm_roe_id, n FROM per_row)
GROUP BY side, firm_roe_id
HAVING sum(n) >= 2
