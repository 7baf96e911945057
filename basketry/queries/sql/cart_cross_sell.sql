WITH scores AS (
    SELECT order_id, b AS product_id, CAST(sum(shared) AS BIGINT) AS score
    FROM baskets JOIN companions ON a = baskets.product_id AND rank_no <= 10
    GROUP BY order_id, b
)
SELECT
    order_id,
    CAST(row_number() OVER (PARTITION BY order_id ORDER BY score DESC, product_id) AS INTEGER) AS rank_no,
    product_id, score
FROM scores ANTI JOIN baskets USING (order_id, product_id)
QUALIFY rank_no <= 3
