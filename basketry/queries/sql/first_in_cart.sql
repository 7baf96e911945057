SELECT
    CAST(row_number() OVER (ORDER BY first_count DESC, product_id) AS INTEGER) AS rank_no,
    *,
    first_count / line_count AS first_share
FROM (
    SELECT product_id, product_name, count(*) FILTER (add_to_cart_order = 1) AS first_count, count(*) AS line_count
    FROM items
    GROUP BY ALL
)
WHERE product_id IS NOT NULL AND first_count > 0
QUALIFY rank_no <= 10
