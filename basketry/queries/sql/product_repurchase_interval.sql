WITH dated AS (
    SELECT *,
        sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS on_day
    FROM current_orders
    WHERE user_id IS NOT NULL AND order_number IS NOT NULL
),
intervals AS (
    SELECT *, on_day - lag(on_day) OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id) AS waited
    FROM dated JOIN baskets USING (order_id)
)
SELECT
    product_id,
    count(*) AS interval_count,
    count(DISTINCT user_id) AS repeat_buyers,
    avg(waited) AS avg_days,
    median(waited) AS median_days
FROM intervals
WHERE waited IS NOT NULL
GROUP BY product_id
