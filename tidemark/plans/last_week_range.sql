-- Last complete Sunday-to-Sunday week before each request date, as text.
SELECT table_name, as_of,
       strftime(as_of - CAST(dayofweek(as_of) AS INTEGER) - 7, '%Y-%m-%d 00:00:00') AS start_ts,
       strftime(as_of - CAST(dayofweek(as_of) AS INTEGER), '%Y-%m-%d 00:00:00') AS end_ts
FROM partition_requests
