SELECT
    department, time_of_day_name,
    count(*) AS line_count,
    count(*) / sum(count(*)) OVER (PARTITION BY department) AS department_share,
    department_share / (sum(count(*)) OVER (PARTITION BY time_of_day_name) / sum(count(*)) OVER ()) AS spike
FROM items
WHERE time_slot_id IS NOT NULL
GROUP BY department, time_of_day_name
