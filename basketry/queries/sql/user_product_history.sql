WITH bought AS (
    SELECT *, nth - row_number() OVER (PARTITION BY user_id, product_id ORDER BY nth) AS streak
    FROM numbered_baskets JOIN baskets USING (order_id)
)
SELECT
    user_id, product_id,
    count(*) AS order_count,
    count(*) / max(user_baskets) AS order_share,
    min(nth) AS first_seen,
    max(nth) AS last_seen,
    max(user_baskets) - max(nth) AS orders_since,
    max(streak_length) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, product_id, streak) AS streak_length FROM bought)
GROUP BY user_id, product_id
