WITH dated AS (
    SELECT
        order_id, user_id,
        sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS on_day,
        sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id) AS today
    FROM current_orders
    WHERE user_id IS NOT NULL AND order_number IS NOT NULL
)
SELECT
    user_id, product_id,
    count(*) AS purchase_count,
    (max(on_day) - min(on_day)) / (count(*) - 1) AS usual_days,
    max(today) - max(on_day) AS days_since
FROM dated JOIN baskets USING (order_id)
GROUP BY user_id, product_id
HAVING purchase_count >= 3 AND days_since > usual_days
