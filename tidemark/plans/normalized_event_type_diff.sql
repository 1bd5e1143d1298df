-- MEOT row report comparing event times at nine fraction digits.
WITH l AS (SELECT * FROM prod_order_events WHERE event_type = 'MEOT'),
     r AS (SELECT * FROM uat_order_events WHERE event_type = 'MEOT'),
pairs AS (
    SELECT l.firm_roe_id IS NOT NULL AS has_left, r.firm_roe_id IS NOT NULL AS has_right,
           coalesce(l.trade_id, r.trade_id) AS trade_id, coalesce(l.trade_key_date, r.trade_key_date) AS trade_key_date,
           l.firm_roe_id AS left_firm_roe_id, r.firm_roe_id AS right_firm_roe_id, l.cat_reporter_imid AS left_cat_reporter_imid, r.cat_reporter_imid AS right_cat_reporter_imid, l.event_timestamp AS left_event_timestamp, r.event_timestamp AS right_event_timestamp
    FROM l FULL OUTER JOIN r ON l.trade_id = r.trade_id AND l.trade_key_date = r.trade_key_date
)
SELECT CASE WHEN NOT has_left THEN 'I' WHEN NOT has_right THEN 'D' ELSE 'C' END AS diff,
       concat_ws(',', CASE WHEN left_firm_roe_id IS DISTINCT FROM right_firm_roe_id THEN 'firm_roe_id' END, CASE WHEN left_cat_reporter_imid IS DISTINCT FROM right_cat_reporter_imid THEN 'cat_reporter_imid' END, CASE WHEN (split_part(left_event_timestamp, '.', 1) || '.' || rpad(split_part(left_event_timestamp, '.', 2), 9, '0')) IS DISTINCT FROM (split_part(right_event_timestamp, '.', 1) || '.' || rpad(split_part(right_event_timestamp, '.', 2), 9, '0')) THEN 'event_timestamp' END) AS changed_columns,
       trade_id, trade_key_date,
       left_firm_roe_id, right_firm_roe_id, left_cat_reporter_imid, right_cat_reporter_imid,
       left_event_timestamp, right_event_timestamp
FROM pairs
WHERE NOT has_left OR NOT has_right OR left_firm_roe_id IS DISTINCT FROM right_firm_roe_id OR left_cat_reporter_imid IS DISTINCT FROM right_cat_reporter_imid OR (split_part(left_event_timestamp, '.', 1) || '.' || rpad(split_part(left_event_timestamp, '.', 2), 9, '0')) IS DISTINCT FROM (split_part(right_event_timestamp, '.', 1) || '.' || rpad(split_part(right_event_timestamp, '.', 2), 9, '0'))
