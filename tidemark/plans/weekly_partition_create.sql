-- One row per distinct requested table and last-week start.
SELECT DISTINCT table_name,
       table_name || '_' || strftime(as_of - CAST(dayofweek(as_of) AS INTEGER) - 7, '%Y_%m_%d') AS partition_name,
       strftime(as_of - CAST(dayofweek(as_of) AS INTEGER) - 7, '%Y-%m-%d 00:00:00') AS start_ts,
       strftime(as_of - CAST(dayofweek(as_of) AS INTEGER), '%Y-%m-%d 00:00:00') AS end_ts
FROM partition_requests
WHERE as_of IS NOT NULL
