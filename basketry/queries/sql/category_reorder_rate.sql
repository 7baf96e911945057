SELECT
    CASE grouping(department, aisle) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department' ELSE 'total' END AS grain,
    department, aisle,
    count(*) AS line_count,
    count(*) FILTER (reordered = 1) AS reordered_lines,
    avg(is_reorder) AS reorder_rate
FROM items
GROUP BY ROLLUP (department, aisle)
HAVING count(*) > 0
