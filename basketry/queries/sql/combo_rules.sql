WITH held_pairs AS (
    SELECT order_id, a, b
    FROM baskets x JOIN baskets y USING (order_id) JOIN pairs ON a = x.product_id AND b = y.product_id
),
rules AS (
    SELECT x.b AS a, y.b AS b, x.a AS product_id, count(*) AS basket_count
    FROM held_pairs x JOIN held_pairs y ON x.order_id = y.order_id AND x.a = y.a AND x.b < y.b
    GROUP BY x.a, x.b, y.b
)
SELECT
    a AS product_id_a, b AS product_id_b, product_id AS then_product_id, basket_count,
    basket_count / shared AS confidence,
    confidence / (n / total) AS lift
FROM rules JOIN pairs USING (a, b) JOIN product_baskets USING (product_id), basket_total
WHERE basket_count > 10 AND basket_count * 10000 >= total
