WITH RECURSIVE links AS (
    SELECT a, b
    FROM pairs JOIN product_baskets x ON x.product_id = a JOIN product_baskets y ON y.product_id = b
    WHERE 20 * shared >= x.n + y.n - shared
),
reachable (product_id, other) AS (
    SELECT DISTINCT a, a FROM links
    UNION
    SELECT product_id, b FROM reachable JOIN links ON a = other
)
SELECT
    product_id,
    min(other) AS family_id,
    count(*) AS family_size,
    (SELECT count(*) FROM links WHERE a = product_id) AS link_count
FROM reachable
GROUP BY product_id
