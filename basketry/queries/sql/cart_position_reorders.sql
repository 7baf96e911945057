SELECT
    add_to_cart_order,
    count(*) AS line_count,
    count(*) FILTER (reordered = 1) AS reordered_lines,
    avg(is_reorder) AS reorder_rate
FROM items
WHERE add_to_cart_order >= 1
GROUP BY add_to_cart_order
