WITH updates AS (
    FROM checked_products
    WHERE is_valid AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY _etl_load_datetime DESC, product_name DESC NULLS LAST, aisle_id DESC NULLS LAST,
                 department_id DESC NULLS LAST
    ) = 1
)
SELECT
    u.product_id, u.product_name, u.aisle_id, u.department_id,
    CASE WHEN p.product_id IS NULL THEN 'inserted'
         WHEN u.product_name IS DISTINCT FROM p.product_name OR u.aisle_id IS DISTINCT FROM p.aisle_id
           OR u.department_id IS DISTINCT FROM p.department_id THEN 'updated'
         ELSE 'unchanged' END AS change_type
FROM updates u LEFT JOIN products p ON p.product_id = u.product_id
UNION ALL
SELECT product_id, product_name, aisle_id, department_id, 'unchanged' FROM products ANTI JOIN updates USING (product_id)
