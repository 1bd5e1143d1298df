-- The UAT event table with every column as text.
SELECT firm_roe_id, event_type, cat_reporter_imid, order_id, order_key_date, trade_id, trade_key_date,
       parent_order_id, event_timestamp, symbol, side, price, quantity, leg_details, source_file,
       strftime(ingest_ts, '%Y-%m-%d %H:%M:%S')
       || CASE WHEN microsecond(ingest_ts) % 1000000 = 0 THEN ''
               ELSE '.' || rtrim(lpad(CAST(microsecond(ingest_ts) % 1000000 AS VARCHAR), 6, '0'), '0') END AS ingest_ts
FROM uat_order_events
