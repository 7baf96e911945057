SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank_no,
    product_id, product_name,
    count(*) AS line_count,
    count(*) / sum(count(*)) OVER () AS line_share
FROM items
WHERE product_id IS NOT NULL
GROUP BY product_id, product_name
QUALIFY rank_no <= 10
