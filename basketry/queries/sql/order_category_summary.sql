SELECT
    CAST(id AS TINYINT) AS order_category_id,
    name AS order_category_name,
    count(order_id) AS order_count,
    count(DISTINCT user_id) AS user_count,
    (SELECT count(*) FROM items WHERE items.order_category_id = id) AS line_count,
    sum(days_since_prior_order) AS total_gap_days,
    avg(days_since_prior_order) AS avg_gap_days
FROM (
    VALUES (1, 'Historical Order (Prior)'), (2, 'Latest Order (Train)'), (3, 'Prediction Target (Test)'), (0, 'Unknown')
) categories (id, name)
LEFT JOIN current_orders ON current_orders.order_category_id = id
GROUP BY id, name
