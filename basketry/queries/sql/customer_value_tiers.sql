SELECT
    user_id, line_count,
    rank() OVER best_first AS value_rank,
    CAST(1 + 10 * (value_rank - 1) // count(*) OVER () AS INTEGER) AS value_decile,
    sum(line_count) OVER best_first / nullif(sum(line_count) OVER (), 0) AS cumulative_share
FROM (SELECT user_id, count(order_id) AS line_count FROM customers LEFT JOIN items USING (user_id) GROUP BY user_id)
WINDOW best_first AS (ORDER BY line_count DESC)
