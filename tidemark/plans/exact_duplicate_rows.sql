-- Production rows landed more than once, with their number of copies.
SELECT *, count(*) AS copies
FROM prod_order_events
GROUP BY ALL
HAVING count(*) >= 2
