SELECT
    order_dow, order_hour_of_day,
    count(*) AS order_count,
    count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER () AS order_share
FROM current_orders
WHERE time_slot_id IS NOT NULL
GROUP BY order_dow, order_hour_of_day
