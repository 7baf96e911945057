SELECT a AS product_id, rank_no, b AS companion_id, product_name AS companion_name, shared AS items_bought_together
FROM companions
WHERE rank_no <= 10 AND a IN (SELECT product_id FROM products)
