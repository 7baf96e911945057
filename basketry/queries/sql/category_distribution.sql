SELECT
    department, aisle,
    count(*) AS line_count,
    count(*) / sum(count(*)) OVER () AS total_share,
    count(*) / sum(count(*)) OVER (PARTITION BY department) AS department_share
FROM items
GROUP BY department, aisle
