SELECT order_id, product_id, add_to_cart_order, reordered, _etl_load_datetime AS first_loaded_at
FROM order_products
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id ORDER BY _etl_load_datetime, add_to_cart_order NULLS LAST, reordered NULLS LAST
) = 1
