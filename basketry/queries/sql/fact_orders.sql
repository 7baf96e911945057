SELECT order_id, user_id, time_slot_id, order_category_id, order_number, days_since_prior_order FROM current_orders
