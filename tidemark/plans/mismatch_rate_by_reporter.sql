-- Matched, changed and one-sided event pairs per reporting firm.
WITH pairs AS (
    SELECT coalesce(l.firm_roe_id, r.firm_roe_id) AS firm_roe_id,
           l.firm_roe_id IS NOT NULL AS has_left, r.firm_roe_id IS NOT NULL AS has_right,
           l.event_type AS left_event_type, r.event_type AS right_event_type,
           l.cat_reporter_imid AS left_cat_reporter_imid, r.cat_reporter_imid AS right_cat_reporter_imid,
           l.order_id AS left_order_id, r.order_id AS right_order_id,
           l.order_key_date AS left_order_key_date, r.order_key_date AS right_order_key_date,
           l.trade_id AS left_trade_id, r.trade_id AS right_trade_id,
           l.trade_key_date AS left_trade_key_date, r.trade_key_date AS right_trade_key_date,
           l.parent_order_id AS left_parent_order_id, r.parent_order_id AS right_parent_order_id,
           l.event_timestamp AS left_event_timestamp, r.event_timestamp AS right_event_timestamp,
           l.symbol AS left_symbol, r.symbol AS right_symbol,
           l.side AS left_side, r.side AS right_side,
           l.price AS left_price, r.price AS right_price,
           l.quantity AS left_quantity, r.quantity AS right_quantity,
           l.leg_details AS left_leg_details, r.leg_details AS right_leg_details,
           l.source_file AS left_source_file, r.source_file AS right_source_file
    FROM prod_order_events AS l
    FULL OUTER JOIN uat_order_events AS r ON l.firm_roe_id = r.firm_roe_id
)
SELECT CASE WHEN has_left THEN left_cat_reporter_imid ELSE right_cat_reporter_imid END AS cat_reporter_imid,
       count(*) FILTER (WHERE has_left AND has_right) AS pairs,
       count(*) FILTER (WHERE has_left AND has_right AND (left_event_type IS DISTINCT FROM right_event_type
   OR left_cat_reporter_imid IS DISTINCT FROM right_cat_reporter_imid
   OR left_order_id IS DISTINCT FROM right_order_id
   OR left_order_key_date IS DISTINCT FROM right_order_key_date
   OR left_trade_id IS DISTINCT FROM right_trade_id
   OR left_trade_key_date IS DISTINCT FROM right_trade_key_date
   OR left_parent_order_id IS DISTINCT FROM right_parent_order_id
   OR left_event_timestamp IS DISTINCT FROM right_event_timestamp
   OR left_symbol IS DISTINCT FROM right_symbol
   OR left_side IS DISTINCT FROM right_side
   OR left_price IS DISTINCT FROM right_price
   OR left_quantity IS DISTINCT FROM right_quantity
   OR left_leg_details IS DISTINCT FROM right_leg_details
   OR left_source_file IS DISTINCT FROM right_source_file)) AS changed_pairs,
       count(*) FILTER (WHERE has_left AND NOT has_right) AS left_only,
       count(*) FILTER (WHERE has_right AND NOT has_left) AS right_only,
       CASE WHEN count(*) FILTER (WHERE has_left AND has_right) > 0
            THEN (count(*) FILTER (WHERE has_left AND has_right AND (left_event_type IS DISTINCT FROM right_event_type
   OR left_cat_reporter_imid IS DISTINCT FROM right_cat_reporter_imid
   OR left_order_id IS DISTINCT FROM right_order_id
   OR left_order_key_date IS DISTINCT FROM right_order_key_date
   OR left_trade_id IS DISTINCT FROM right_trade_id
   OR left_trade_key_date IS DISTINCT FROM right_trade_key_date
   OR left_parent_order_id IS DISTINCT FROM right_parent_order_id
   OR left_event_timestamp IS DISTINCT FROM right_event_timestamp
   OR left_symbol IS DISTINCT FROM right_symbol
   OR left_side IS DISTINCT FROM right_side
   OR left_price IS DISTINCT FROM right_price
   OR left_quantity IS DISTINCT FROM right_quantity
   OR left_leg_details IS DISTINCT FROM right_leg_details
   OR left_source_file IS DISTINCT FROM right_source_file)))::DOUBLE
                 / count(*) FILTER (WHERE has_left AND has_right) END AS change_rate
FROM pairs
GROUP BY 1
