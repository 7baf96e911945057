WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT order_id, unnest(earlier) AS product_id FROM steps)
),
thens AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT order_id, unnest(later) AS product_id FROM steps)
)
SELECT
    firsts.product_id,
    thens.product_id AS next_product_id,
    count(*) AS step_count,
    count(*) / firsts.n AS confidence,
    (count(*) / firsts.n) / (thens.n / (SELECT count(*) FROM steps)) AS lift
FROM firsts JOIN thens USING (order_id)
GROUP BY firsts.product_id, thens.product_id, firsts.n, thens.n
HAVING count(*) > 10
