SELECT
    product_id,
    count(*) AS line_count,
    min(order_id) AS min_order_id,
    max(order_id) AS max_order_id,
    max(_etl_load_datetime) AS last_loaded_at
FROM order_products
GROUP BY product_id
