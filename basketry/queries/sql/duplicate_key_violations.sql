SELECT
    'order_products' AS table_name, order_id, product_id, count(*) AS row_count,
    count(DISTINCT (add_to_cart_order, reordered)) AS version_count
FROM order_products
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
HAVING count(*) > 1
UNION ALL
SELECT
    'order_headers', order_id, NULL, count(*),
    count(DISTINCT (user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order))
FROM order_headers
GROUP BY order_id
HAVING count(*) > 1
