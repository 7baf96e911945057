SELECT
    product_id, product_name, line_count,
    count(*) OVER same_name AS namesakes,
    first_value(product_id) OVER (same_name ORDER BY line_count DESC, product_id) AS main_product_id
FROM (
    SELECT product_id, product_name, count(_source_file_name) AS line_count
    FROM products LEFT JOIN order_products USING (product_id)
    WHERE product_name IS NOT NULL
    GROUP BY ALL
)
WINDOW same_name AS (PARTITION BY lower(rtrim(product_name, ' ')))
QUALIFY namesakes > 1
