-- Row report of every event type, each keyed by its own columns.
WITH keyed_l AS (
    SELECT *, event_type IN ('MEOT', 'MEOF') AS is_trade,
           CASE WHEN event_type IN ('MEOT', 'MEOF') THEN trade_id ELSE order_id END AS k1,
           CASE WHEN event_type IN ('MEOT', 'MEOF') THEN trade_key_date ELSE order_key_date END AS k2
    FROM prod_order_events WHERE event_type IS NOT NULL
), keyed_r AS (
    SELECT *, event_type IN ('MEOT', 'MEOF') AS is_trade,
           CASE WHEN event_type IN ('MEOT', 'MEOF') THEN trade_id ELSE order_id END AS k1,
           CASE WHEN event_type IN ('MEOT', 'MEOF') THEN trade_key_date ELSE order_key_date END AS k2
    FROM uat_order_events WHERE event_type IS NOT NULL
), pairs AS (
    SELECT l.firm_roe_id IS NOT NULL AS has_left, r.firm_roe_id IS NOT NULL AS has_right,
           coalesce(l.event_type, r.event_type) AS event_type,
           coalesce(l.k1, r.k1) AS k1, coalesce(l.k2, r.k2) AS k2,
           l.firm_roe_id AS left_firm_roe_id, r.firm_roe_id AS right_firm_roe_id, l.cat_reporter_imid AS left_cat_reporter_imid, r.cat_reporter_imid AS right_cat_reporter_imid, l.event_timestamp AS left_event_timestamp, r.event_timestamp AS right_event_timestamp
    FROM keyed_l AS l FULL OUTER JOIN keyed_r AS r
      ON l.event_type = r.event_type AND l.k1 = r.k1 AND l.k2 = r.k2
), report AS (
    SELECT event_type,
           CASE WHEN NOT has_left THEN 'I' WHEN NOT has_right THEN 'D' ELSE 'C' END AS diff,
           concat_ws(',', CASE WHEN left_firm_roe_id IS DISTINCT FROM right_firm_roe_id THEN 'firm_roe_id' END, CASE WHEN left_cat_reporter_imid IS DISTINCT FROM right_cat_reporter_imid THEN 'cat_reporter_imid' END, CASE WHEN left_event_timestamp IS DISTINCT FROM right_event_timestamp THEN 'event_timestamp' END) AS changed_columns,
           CASE WHEN event_type NOT IN ('MEOT', 'MEOF') THEN k1 END AS order_id,
           CASE WHEN event_type NOT IN ('MEOT', 'MEOF') THEN k2 END AS order_key_date,
           CASE WHEN event_type IN ('MEOT', 'MEOF') THEN k1 END AS trade_id,
           CASE WHEN event_type IN ('MEOT', 'MEOF') THEN k2 END AS trade_key_date,
           left_firm_roe_id, right_firm_roe_id, left_cat_reporter_imid, right_cat_reporter_imid,
           left_event_timestamp, right_event_timestamp
    FROM pairs
    WHERE NOT has_left OR NOT has_right OR left_firm_roe_id IS DISTINCT FROM right_firm_roe_id OR left_cat_reporter_imid IS DISTINCT FROM right_cat_reporter_imid OR left_event_timestamp IS DISTINCT FROM right_event_timestamp
)
SELECT * FROM report
