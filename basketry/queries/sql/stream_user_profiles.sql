SELECT
    user_id, total_lifetime_orders, user_segment, avg_days_between_orders,
    first(order_id ORDER BY order_number DESC NULLS LAST, order_id DESC) AS latest_order_id,
    max(_etl_load_datetime) AS last_loaded_at
FROM customers JOIN current_orders USING (user_id)
GROUP BY ALL
