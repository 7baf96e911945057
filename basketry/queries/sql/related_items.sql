SELECT rank_no, b AS product_id, product_name, shared AS items_bought_together
FROM companions
WHERE rank_no <= 10
    AND a = (SELECT product_id FROM products WHERE lower(rtrim(product_name, ' ')) = 'ombrelo snack bananas')
