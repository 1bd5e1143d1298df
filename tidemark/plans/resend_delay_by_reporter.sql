WITH events AS (
    SELECT
        firm_roe_id,
        first(cat_reporter_imid ORDER BY ingest_ts NULLS LAST, cat_reporter_imid NULLS LAST) AS cat_reporter_imid,
        count(DISTINCT row(event_type, cat_reporter_imid, order_id, order_key_date, trade_id, trade_key_date,
                           parent_order_id, event_timestamp, symbol, side, price, quantity, leg_details)) > 1 AS resent,
        (epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts))) / 1e6 AS delay
    FROM prod_order_events
    WHERE firm_roe_id IS NOT NULL
    GROUP BY firm_roe_id
)
SELECT
    cat_reporter_imid,
    count(*) AS events,
    count(*) FILTER (resent) AS resent_events,
    avg(delay) FILTER (resent) AS mean_delay_s,
    max(delay) FILTER (resent) AS max_delay_s
FROM events
GROUP BY cat_reporter_imid
