SELECT
    product_id, items.product_name,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS buyer_count,
    avg(is_reorder) AS reorder_rate,
    avg(add_to_cart_order) AS avg_cart_position,
    b AS top_companion_id,
    shared AS items_bought_together
FROM items LEFT JOIN companions ON a = product_id AND rank_no = 1
WHERE product_id IS NOT NULL
GROUP BY ALL
