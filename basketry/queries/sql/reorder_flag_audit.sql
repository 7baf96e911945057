SELECT
    order_id, user_id, product_id, order_number,
    min(order_number) OVER (PARTITION BY user_id, product_id) AS first_order_number,
    reordered,
    CAST(order_number > first_order_number AS TINYINT) AS expected_flag
FROM items
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND order_number IS NOT NULL
QUALIFY reordered IS DISTINCT FROM expected_flag
