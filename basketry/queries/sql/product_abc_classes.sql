SELECT
    product_id, line_count, rank_no,
    so_far / nullif(total, 0) AS cumulative_share,
    CASE WHEN line_count = 0 THEN 'unsold'
         WHEN 100 * (so_far - line_count) < 80 * total THEN 'A'
         WHEN 100 * (so_far - line_count) < 95 * total THEN 'B'
         ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking
        AS rank_no, sum(line_count) OVER ranking AS so_far, sum(line_count) OVER () AS total
    FROM (SELECT product_id, count(order_id) AS line_count
          FROM products LEFT JOIN items USING (product_id) GROUP BY ALL)
    WINDOW ranking AS (ORDER BY line_count DESC, product_id)
)
