-- Differing cells and distinct affected events per column of the cell report.
-- A full outer join pairs rows; an absent side reads as NULL.
WITH pairs AS (
    SELECT coalesce(l.firm_roe_id, r.firm_roe_id) AS firm_roe_id,
           l.event_type AS l_event_type, r.event_type AS r_event_type,
           l.cat_reporter_imid AS l_cat_reporter_imid, r.cat_reporter_imid AS r_cat_reporter_imid,
           l.order_id AS l_order_id, r.order_id AS r_order_id,
           l.order_key_date AS l_order_key_date, r.order_key_date AS r_order_key_date,
           l.trade_id AS l_trade_id, r.trade_id AS r_trade_id,
           l.trade_key_date AS l_trade_key_date, r.trade_key_date AS r_trade_key_date,
           l.parent_order_id AS l_parent_order_id, r.parent_order_id AS r_parent_order_id,
           l.event_timestamp AS l_event_timestamp, r.event_timestamp AS r_event_timestamp,
           l.symbol AS l_symbol, r.symbol AS r_symbol,
           l.side AS l_side, r.side AS r_side,
           l.price AS l_price, r.price AS r_price,
           l.quantity AS l_quantity, r.quantity AS r_quantity,
           l.leg_details AS l_leg_details, r.leg_details AS r_leg_details,
           l.source_file AS l_source_file, r.source_file AS r_source_file
    FROM prod_order_events AS l
    FULL OUTER JOIN uat_order_events AS r ON l.firm_roe_id = r.firm_roe_id
)
, cells AS (
SELECT firm_roe_id, 'event_type' AS column_name, l_event_type AS old_value, r_event_type AS new_value
FROM pairs WHERE l_event_type IS DISTINCT FROM r_event_type
UNION ALL
SELECT firm_roe_id, 'cat_reporter_imid' AS column_name, l_cat_reporter_imid AS old_value, r_cat_reporter_imid AS new_value
FROM pairs WHERE l_cat_reporter_imid IS DISTINCT FROM r_cat_reporter_imid
UNION ALL
SELECT firm_roe_id, 'order_id' AS column_name, l_order_id AS old_value, r_order_id AS new_value
FROM pairs WHERE l_order_id IS DISTINCT FROM r_order_id
UNION ALL
SELECT firm_roe_id, 'order_key_date' AS column_name, l_order_key_date AS old_value, r_order_key_date AS new_value
FROM pairs WHERE l_order_key_date IS DISTINCT FROM r_order_key_date
UNION ALL
SELECT firm_roe_id, 'trade_id' AS column_name, l_trade_id AS old_value, r_trade_id AS new_value
FROM pairs WHERE l_trade_id IS DISTINCT FROM r_trade_id
UNION ALL
SELECT firm_roe_id, 'trade_key_date' AS column_name, l_trade_key_date AS old_value, r_trade_key_date AS new_value
FROM pairs WHERE l_trade_key_date IS DISTINCT FROM r_trade_key_date
UNION ALL
SELECT firm_roe_id, 'parent_order_id' AS column_name, l_parent_order_id AS old_value, r_parent_order_id AS new_value
FROM pairs WHERE l_parent_order_id IS DISTINCT FROM r_parent_order_id
UNION ALL
SELECT firm_roe_id, 'event_timestamp' AS column_name, l_event_timestamp AS old_value, r_event_timestamp AS new_value
FROM pairs WHERE l_event_timestamp IS DISTINCT FROM r_event_timestamp
UNION ALL
SELECT firm_roe_id, 'symbol' AS column_name, l_symbol AS old_value, r_symbol AS new_value
FROM pairs WHERE l_symbol IS DISTINCT FROM r_symbol
UNION ALL
SELECT firm_roe_id, 'side' AS column_name, l_side AS old_value, r_side AS new_value
FROM pairs WHERE l_side IS DISTINCT FROM r_side
UNION ALL
SELECT firm_roe_id, 'price' AS column_name, l_price AS old_value, r_price AS new_value
FROM pairs WHERE l_price IS DISTINCT FROM r_price
UNION ALL
SELECT firm_roe_id, 'quantity' AS column_name, l_quantity AS old_value, r_quantity AS new_value
FROM pairs WHERE l_quantity IS DISTINCT FROM r_quantity
UNION ALL
SELECT firm_roe_id, 'leg_details' AS column_name, l_leg_details AS old_value, r_leg_details AS new_value
FROM pairs WHERE l_leg_details IS DISTINCT FROM r_leg_details
UNION ALL
SELECT firm_roe_id, 'source_file' AS column_name, l_source_file AS old_value, r_source_file AS new_value
FROM pairs WHERE l_source_file IS DISTINCT FROM r_source_file
)
SELECT column_name, count(*) AS mismatches, count(DISTINCT firm_roe_id) AS events
FROM cells GROUP BY column_name
