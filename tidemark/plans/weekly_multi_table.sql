-- Rows of the week 2025-04-20 to 2025-04-27 written per table.
SELECT 'prod_order_events' AS table_name, 'prod_order_events_2025_04_20' AS partition_name,
       '2025-04-20 00:00:00' AS start_ts, '2025-04-27 00:00:00' AS end_ts, count(*) AS rows_written
FROM prod_order_events WHERE ingest_ts >= TIMESTAMP '2025-04-20' AND ingest_ts < TIMESTAMP '2025-04-27'
UNION ALL
SELECT 'uat_order_events', 'uat_order_events_2025_04_20', '2025-04-20 00:00:00', '2025-04-27 00:00:00', count(*)
FROM uat_order_events WHERE ingest_ts >= TIMESTAMP '2025-04-20' AND ingest_ts < TIMESTAMP '2025-04-27'
