SELECT
    product_id,
    product_name,
    left(coalesce(department, 'Unknown'), 100) AS department,
    left(coalesce(aisle, 'Unknown'), 100) AS aisle
FROM named_products
