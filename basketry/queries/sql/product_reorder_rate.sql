SELECT
    product_id, product_name,
    count(*) AS line_count,
    count(*) FILTER (reordered = 1) AS reordered_lines,
    avg(is_reorder) AS reorder_rate
FROM items
WHERE product_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
