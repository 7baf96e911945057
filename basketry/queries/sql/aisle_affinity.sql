WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY aisle_id) AS n
    FROM (SELECT DISTINCT order_id, aisle_id FROM baskets JOIN products USING (product_id) WHERE aisle_id IS NOT NULL)
)
SELECT
    x.aisle_id AS aisle_id_a, y.aisle_id AS aisle_id_b,
    count(*) AS order_count,
    x.n AS order_count_a,
    y.n AS order_count_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM visits) / (x.n * y.n) AS lift
FROM visits x JOIN visits y ON x.order_id = y.order_id AND x.aisle_id < y.aisle_id
GROUP BY x.aisle_id, y.aisle_id, x.n, y.n
HAVING count(*) > 10
