-- The UAT event table with event type and event id first.
SELECT event_type, firm_roe_id, cat_reporter_imid, order_id, order_key_date, trade_id, trade_key_date,
       parent_order_id, event_timestamp, symbol, side, price, quantity, leg_details, source_file, ingest_ts
FROM uat_order_events
