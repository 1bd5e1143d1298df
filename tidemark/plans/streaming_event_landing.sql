-- Each distinct production row once, with its Sunday-aligned landing week.
SELECT DISTINCT *, CAST(ingest_ts AS DATE) - CAST(dayofweek(ingest_ts) AS INTEGER) AS week_start
FROM prod_order_events
