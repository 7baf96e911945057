SELECT
    customers.*,
    count(DISTINCT product_id) AS distinct_products,
    count(order_id) AS line_count,
    avg(is_reorder) AS reorder_rate,
    count(order_id) / nullif(count(DISTINCT order_id), 0) AS lines_per_order
FROM customers LEFT JOIN items USING (user_id)
GROUP BY ALL
