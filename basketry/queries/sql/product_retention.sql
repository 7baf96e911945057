SELECT
    product_id,
    count(*) AS buyer_count,
    count(*) FILTER (came_back) AS returning_buyers,
    count(*) FILTER (times > 1) AS repeat_buyers,
    repeat_buyers / nullif(returning_buyers, 0) AS retention_rate
FROM (
    SELECT user_id, product_id, count(*) AS times, min(nth) < max(user_baskets) AS came_back
    FROM numbered_baskets JOIN baskets USING (order_id)
    GROUP BY ALL
)
GROUP BY product_id
