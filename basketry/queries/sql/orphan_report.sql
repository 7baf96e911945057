SELECT problem, id_value, count(*) AS row_count
FROM (
    SELECT 'line_without_order' AS problem, order_id AS id_value
    FROM order_products ANTI JOIN order_headers USING (order_id)
    UNION ALL SELECT 'line_without_product', product_id FROM order_products ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'product_without_aisle', aisle_id FROM products ANTI JOIN aisles USING (aisle_id)
    UNION ALL SELECT 'product_without_department', department_id
    FROM products ANTI JOIN departments USING (department_id)
    UNION ALL SELECT 'order_without_lines', order_id FROM current_orders ANTI JOIN order_products USING (order_id)
    WHERE order_category_id <> 3
)
WHERE id_value IS NOT NULL
GROUP BY ALL
