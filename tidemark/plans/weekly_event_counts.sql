-- Production events per Sunday-aligned landing week and event type.
SELECT CAST(ingest_ts AS DATE) - CAST(dayofweek(ingest_ts) AS INTEGER) AS week_start, event_type, count(*) AS events
FROM prod_order_events
GROUP BY ALL
