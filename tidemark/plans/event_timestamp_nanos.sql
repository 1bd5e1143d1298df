-- Production event times with exactly nine fraction digits.
SELECT firm_roe_id, event_timestamp,
       split_part(event_timestamp, '.', 1) || '.' || rpad(split_part(event_timestamp, '.', 2), 9, '0') AS event_timestamp_nano
FROM prod_order_events
