SELECT
    day_type,
    count(*) AS order_count,
    count(DISTINCT order_dow) FILTER (order_dow BETWEEN 0 AND 6) AS day_count,
    order_count / nullif(day_count, 0) AS orders_per_day
FROM current_orders
WHERE time_slot_id IS NOT NULL
GROUP BY day_type
