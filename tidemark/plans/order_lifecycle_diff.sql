WITH events AS (
    SELECT 'prod' AS side, order_id, order_key_date, firm_roe_id, event_type, substr(event_timestamp, 1, 15) AS second FROM prod_order_events
    UNION
    SELECT 'uat', order_id, order_key_date, firm_roe_id, event_type, substr(event_timestamp, 1, 15) FROM uat_order_events
), lives AS (
    SELECT order_id, order_key_date,
        coalesce(list(event_type ORDER BY second NULLS FIRST, event_type NULLS FIRST) FILTER (side = 'prod'), []) AS prod_events,
        coalesce(list(event_type ORDER BY second NULLS FIRST, event_type NULLS FIRST) FILTER (side = 'uat'), []) AS uat_events
    FROM events WHERE order_id IS NOT NULL AND order_key_date IS NOT NULL
    GROUP BY order_id, order_key_date
)
SELECT * FROM lives WHERE prod_events IS DISTINCT FROM uat_events
