SELECT
    user_id,
    max(gap) FILTER (recency = 1) AS latest_gap,
    count(*) - 1 AS earlier_gaps,
    avg(gap) FILTER (recency > 1) AS earlier_avg_gap,
    latest_gap > 2 * earlier_avg_gap AS at_risk
FROM (
    SELECT
        user_id,
        days_since_prior_order AS gap,
        row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS recency
    FROM current_orders
    WHERE user_id IS NOT NULL AND order_number IS NOT NULL AND days_since_prior_order IS NOT NULL
)
GROUP BY user_id
HAVING count(*) >= 2
