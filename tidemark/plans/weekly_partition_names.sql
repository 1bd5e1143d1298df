-- Name of last week's partition for each requested table and date.
SELECT table_name, as_of,
       table_name || '_' || strftime(as_of - CAST(dayofweek(as_of) AS INTEGER) - 7, '%Y_%m_%d') AS partition_name
FROM partition_requests
