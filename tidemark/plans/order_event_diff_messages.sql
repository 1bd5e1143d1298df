-- Readable messages per differing event pair, ignoring case and outer spaces.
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
), messages AS (
    SELECT firm_roe_id, list_filter([
        CASE WHEN lower(trim(left_event_type, ' ')) IS DISTINCT FROM lower(trim(right_event_type, ' ')) THEN 'event_type: ' || coalesce(left_event_type, 'NULL') || ' → ' || coalesce(right_event_type, 'NULL') END,
        CASE WHEN lower(trim(left_cat_reporter_imid, ' ')) IS DISTINCT FROM lower(trim(right_cat_reporter_imid, ' ')) THEN 'cat_reporter_imid: ' || coalesce(left_cat_reporter_imid, 'NULL') || ' → ' || coalesce(right_cat_reporter_imid, 'NULL') END,
        CASE WHEN lower(trim(left_order_id, ' ')) IS DISTINCT FROM lower(trim(right_order_id, ' ')) THEN 'order_id: ' || coalesce(left_order_id, 'NULL') || ' → ' || coalesce(right_order_id, 'NULL') END,
        CASE WHEN lower(trim(left_order_key_date, ' ')) IS DISTINCT FROM lower(trim(right_order_key_date, ' ')) THEN 'order_key_date: ' || coalesce(left_order_key_date, 'NULL') || ' → ' || coalesce(right_order_key_date, 'NULL') END,
        CASE WHEN lower(trim(left_trade_id, ' ')) IS DISTINCT FROM lower(trim(right_trade_id, ' ')) THEN 'trade_id: ' || coalesce(left_trade_id, 'NULL') || ' → ' || coalesce(right_trade_id, 'NULL') END,
        CASE WHEN lower(trim(left_trade_key_date, ' ')) IS DISTINCT FROM lower(trim(right_trade_key_date, ' ')) THEN 'trade_key_date: ' || coalesce(left_trade_key_date, 'NULL') || ' → ' || coalesce(right_trade_key_date, 'NULL') END,
        CASE WHEN lower(trim(left_parent_order_id, ' ')) IS DISTINCT FROM lower(trim(right_parent_order_id, ' ')) THEN 'parent_order_id: ' || coalesce(left_parent_order_id, 'NULL') || ' → ' || coalesce(right_parent_order_id, 'NULL') END,
        CASE WHEN lower(trim(left_event_timestamp, ' ')) IS DISTINCT FROM lower(trim(right_event_timestamp, ' ')) THEN 'event_timestamp: ' || coalesce(left_event_timestamp, 'NULL') || ' → ' || coalesce(right_event_timestamp, 'NULL') END,
        CASE WHEN lower(trim(left_symbol, ' ')) IS DISTINCT FROM lower(trim(right_symbol, ' ')) THEN 'symbol: ' || coalesce(left_symbol, 'NULL') || ' → ' || coalesce(right_symbol, 'NULL') END,
        CASE WHEN lower(trim(left_side, ' ')) IS DISTINCT FROM lower(trim(right_side, ' ')) THEN 'side: ' || coalesce(left_side, 'NULL') || ' → ' || coalesce(right_side, 'NULL') END,
        CASE WHEN lower(trim(left_price, ' ')) IS DISTINCT FROM lower(trim(right_price, ' ')) THEN 'price: ' || coalesce(left_price, 'NULL') || ' → ' || coalesce(right_price, 'NULL') END,
        CASE WHEN lower(trim(left_quantity, ' ')) IS DISTINCT FROM lower(trim(right_quantity, ' ')) THEN 'quantity: ' || coalesce(left_quantity, 'NULL') || ' → ' || coalesce(right_quantity, 'NULL') END,
        CASE WHEN lower(trim(left_leg_details, ' ')) IS DISTINCT FROM lower(trim(right_leg_details, ' ')) THEN 'leg_details: ' || coalesce(left_leg_details, 'NULL') || ' → ' || coalesce(right_leg_details, 'NULL') END,
        CASE WHEN lower(trim(left_source_file, ' ')) IS DISTINCT FROM lower(trim(right_source_file, ' ')) THEN 'source_file: ' || coalesce(left_source_file, 'NULL') || ' → ' || coalesce(right_source_file, 'NULL') END
    ], lambda m: m IS NOT NULL) AS differences
    FROM pairs
)
SELECT firm_roe_id, differences FROM messages WHERE len(differences) > 0
