SELECT
    user_segment,
    count(DISTINCT user_id) AS user_count,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER () AS order_share,
    avg(days_since_prior_order) AS avg_days_between_orders
FROM current_orders JOIN customers USING (user_id)
GROUP BY user_segment
