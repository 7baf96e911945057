WITH RECURSIVE nodes AS (
    SELECT a AS product_id, count(*) AS companion_count, CAST(sum(shared) AS BIGINT) AS total_weight,
        count(*) OVER () AS m
    FROM pairs
    GROUP BY a
),
scores (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / m FROM nodes
    UNION ALL
    SELECT iteration + 1, b, 0.15 / m + 0.85 * sum(score * shared / total_weight)
    FROM scores JOIN nodes USING (product_id) JOIN pairs ON a = product_id
    WHERE iteration < 20
    GROUP BY iteration, b, m
)
SELECT product_id, companion_count, total_weight, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 20
