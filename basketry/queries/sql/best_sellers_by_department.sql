SELECT
    department,
    CAST(row_number() OVER (PARTITION BY department ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank_no,
    product_id, product_name,
    count(*) AS line_count,
    count(*) / sum(count(*)) OVER (PARTITION BY department) AS department_share
FROM items
WHERE product_id IS NOT NULL
GROUP BY department, product_id, product_name
QUALIFY rank_no <= 10
