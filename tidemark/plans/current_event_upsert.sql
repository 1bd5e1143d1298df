-- Latest row per event id: greatest landing time, then other columns as text, NULL lowest.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY firm_roe_id
        ORDER BY ingest_ts DESC NULLS LAST, event_type DESC NULLS LAST, cat_reporter_imid DESC NULLS LAST,
                 order_id DESC NULLS LAST, order_key_date DESC NULLS LAST, trade_id DESC NULLS LAST,
                 trade_key_date DESC NULLS LAST, parent_order_id DESC NULLS LAST, event_timestamp DESC NULLS LAST,
                 symbol DESC NULLS LAST, side DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST,
                 leg_details DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM prod_order_events
) WHERE rn = 1
