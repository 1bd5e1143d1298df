-- Plain and strict Sunday week start of every request date.
SELECT table_name, as_of,
       as_of - CAST(dayofweek(as_of) AS INTEGER) AS week_start,
       as_of - CAST(CASE WHEN dayofweek(as_of) = 0 THEN 7 ELSE dayofweek(as_of) END AS INTEGER) AS strict_week_start
FROM partition_requests
