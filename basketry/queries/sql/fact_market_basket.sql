SELECT a AS product_id_a, b AS product_id_b, shared AS items_bought_together FROM pairs
