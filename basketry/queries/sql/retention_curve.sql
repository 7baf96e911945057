SELECT
    nth_order,
    count(*) AS user_count,
    coalesce(lead(count(*)) OVER (ORDER BY nth_order), 0) / count(*) AS continue_rate,
    avg(days_since_prior_order) AS avg_gap_days,
    sum(reorders) / sum(lines) AS reorder_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS nth_order
    FROM current_orders
    WHERE user_id IS NOT NULL AND order_number IS NOT NULL
)
LEFT JOIN (SELECT order_id, count(*) AS lines, sum(is_reorder) AS reorders FROM items GROUP BY order_id)
    USING (order_id)
GROUP BY nth_order
