SELECT
    user_segment,
    CAST(floor(days_since_prior_order) AS BIGINT) AS gap_days,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY user_segment) AS segment_share,
    sum(count(*)) OVER (PARTITION BY user_segment ORDER BY gap_days)
        / sum(count(*)) OVER (PARTITION BY user_segment) AS cumulative_share
FROM current_orders JOIN customers USING (user_id)
WHERE days_since_prior_order IS NOT NULL
GROUP BY user_segment, gap_days
