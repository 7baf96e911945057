WITH RECURSIVE sets (members, holders) AS (
    SELECT [product_id], list(order_id)
    FROM baskets, basket_total
    GROUP BY product_id, total
    HAVING count(*) > 10 AND count(*) * 1000 >= total
    UNION ALL
    SELECT list_append(members, product_id), list(order_id)
    FROM (SELECT members, unnest(holders) AS order_id FROM sets) JOIN baskets USING (order_id), basket_total
    WHERE product_id > members[-1]
    GROUP BY members, product_id, total
    HAVING count(*) > 10 AND count(*) * 1000 >= total
)
SELECT
    array_to_string(members, ',') AS itemset,
    CAST(len(members) AS INTEGER) AS item_count,
    len(holders) AS basket_count,
    len(holders) / total AS support
FROM sets, basket_total
