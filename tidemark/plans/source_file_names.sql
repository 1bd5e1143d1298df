-- Delivered file name of each production event's source URI.
SELECT firm_roe_id, source_file,
       string_split(split_part(source_file, '?', 1), '/')[-1] AS file_name
FROM prod_order_events
