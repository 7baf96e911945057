SELECT user_id, total_lifetime_orders, max_order_sequence FROM customers
