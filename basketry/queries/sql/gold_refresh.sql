SELECT 'dim_products' AS table_name, count(*) AS row_count, count(*) FILTER (product_name IS NULL) AS rows_with_nulls
FROM products
UNION ALL SELECT 'dim_time_slot', count(DISTINCT time_slot_id), 0 FROM current_orders
UNION ALL SELECT 'dim_users', count(*), count(*) FILTER (max_order_sequence IS NULL OR orders_with_gap_data = 0)
FROM customers
UNION ALL SELECT 'dim_order_category', 4, 0
UNION ALL SELECT 'fact_orders', count(*), count(*) FILTER (
    user_id IS NULL OR time_slot_id IS NULL OR order_number IS NULL OR days_since_prior_order IS NULL
) FROM current_orders
UNION ALL SELECT 'fact_order_items', count(*), count(*) FILTER (
    user_id IS NULL OR time_slot_id IS NULL OR product_id IS NULL OR add_to_cart_order IS NULL OR reordered IS NULL
) FROM items
