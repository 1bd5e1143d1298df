-- Production events per Sunday-aligned landing week.
SELECT CAST(ingest_ts AS DATE) - CAST(dayofweek(ingest_ts) AS INTEGER) AS week_start, count(*) AS events
FROM prod_order_events
GROUP BY ALL
