-- One message per event pair whose symbol differs, ignoring case and outer spaces.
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
SELECT firm_roe_id, 'symbol: ' || coalesce(left_symbol, 'NULL') || ' → ' || coalesce(right_symbol, 'NULL') AS difference
FROM pairs
WHERE lower(trim(left_symbol, ' ')) IS DISTINCT FROM lower(trim(right_symbol, ' '))
