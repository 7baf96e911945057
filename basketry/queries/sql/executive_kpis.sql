SELECT
    (SELECT count(*) FROM current_orders) AS order_count,
    (SELECT count(*) FROM customers) AS user_count,
    count(DISTINCT product_id) AS products_sold,
    count(*) AS line_count,
    avg(is_reorder) AS reorder_rate,
    count(*) / nullif(count(DISTINCT order_id), 0) AS lines_per_order,
    (SELECT avg(days_since_prior_order) FROM current_orders) AS avg_days_between_orders
FROM items
