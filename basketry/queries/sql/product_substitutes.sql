WITH dropped AS (SELECT order_id, user_id, unnest([p FOR p IN earlier IF NOT list_contains(later, p)]) AS product_id
      FROM steps),
added AS (SELECT order_id, unnest([p FOR p IN later IF NOT list_contains(earlier, p)]) AS substitute_id FROM steps)
SELECT
    dropped.product_id,
    CAST(row_number() OVER (PARTITION BY dropped.product_id ORDER BY count(*) DESC, substitute_id) AS INTEGER)
        AS rank_no,
    substitute_id,
    count(*) AS swap_count,
    count(DISTINCT user_id) AS user_count
FROM dropped
JOIN added USING (order_id)
JOIN products x ON x.product_id = dropped.product_id
JOIN products y ON y.product_id = substitute_id AND y.aisle_id = x.aisle_id
GROUP BY dropped.product_id, substitute_id
QUALIFY rank_no <= 3
