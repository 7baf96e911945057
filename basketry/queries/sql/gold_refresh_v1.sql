SELECT
    order_id, user_id, product_id, time_slot_id, eval_set, order_number, days_since_prior_order,
    add_to_cart_order, reordered, p.product_name, p.department, p.aisle, total_lifetime_orders, max_order_sequence,
    CASE WHEN time_slot_id IS NULL THEN NULL WHEN order_dow IN (0, 1) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
    CASE WHEN time_slot_id IS NOT NULL THEN time_of_day_name END AS time_of_day_name
FROM items LEFT JOIN named_products p USING (product_id) LEFT JOIN customers USING (user_id)
