WITH prod AS (
    SELECT DISTINCT firm_roe_id, event_type, substr(event_timestamp, 1, 15) AS second,
        CASE WHEN event_type IN ('MEOT', 'MEOF') THEN trade_id ELSE order_id END AS key_id,
        CASE WHEN event_type IN ('MEOT', 'MEOF') THEN trade_key_date ELSE order_key_date END AS key_date
    FROM prod_order_events WHERE firm_roe_id NOT IN (SELECT firm_roe_id FROM uat_order_events WHERE firm_roe_id IS NOT NULL)
), uat AS (
    SELECT DISTINCT firm_roe_id, event_type, substr(event_timestamp, 1, 15) AS second,
        CASE WHEN event_type IN ('MEOT', 'MEOF') THEN trade_id ELSE order_id END AS key_id,
        CASE WHEN event_type IN ('MEOT', 'MEOF') THEN trade_key_date ELSE order_key_date END AS key_date
    FROM uat_order_events WHERE firm_roe_id NOT IN (SELECT firm_roe_id FROM prod_order_events WHERE firm_roe_id IS NOT NULL)
), pairs AS (
    SELECT DISTINCT prod.firm_roe_id AS prod_firm_roe_id, uat.firm_roe_id AS uat_firm_roe_id
    FROM prod JOIN uat USING (event_type, second, key_id, key_date)
)
SELECT *, count(*) OVER (PARTITION BY prod_firm_roe_id) = 1 AND count(*) OVER (PARTITION BY uat_firm_roe_id) = 1 AS is_unique
FROM pairs
