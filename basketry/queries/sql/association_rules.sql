SELECT
    a AS product_id_a, b AS product_id_b, shared AS items_bought_together,
    shared / total AS support,
    shared / x.n AS confidence,
    shared * total / (x.n * y.n) AS lift
FROM pairs JOIN product_baskets x ON x.product_id = a JOIN product_baskets y ON y.product_id = b, basket_total
