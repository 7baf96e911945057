SELECT
    department, aisle, order_hour_of_day,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count,
    avg(is_reorder) AS reorder_rate
FROM items
WHERE time_slot_id IS NOT NULL
GROUP BY ALL
