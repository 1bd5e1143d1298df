-- Events per event week and those landed after their week ended.
WITH t AS (
    SELECT ingest_ts, try_strptime(substr(event_timestamp, 1, 15), '%Y%m%dT%H%M%S') AS event_time
    FROM prod_order_events
    WHERE regexp_full_match(substr(event_timestamp, 1, 15), '[0-9]{8}T[0-9]{6}')
), w AS (
    SELECT ingest_ts, CAST(event_time AS DATE) - CAST(dayofweek(event_time) AS INTEGER) AS week_start
    FROM t WHERE event_time IS NOT NULL
)
SELECT week_start, count(*) AS events, count(*) FILTER (WHERE ingest_ts >= week_start + 7) AS late_events
FROM w GROUP BY week_start
