SELECT
    user_segment, department, day_type,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS user_count,
    count(*) AS line_count,
    avg(is_reorder) AS reorder_rate
FROM (
    SELECT * REPLACE (
        coalesce(user_segment, 'Unknown') AS user_segment, if(time_slot_id IS NULL, 'Unknown', day_type) AS day_type
    )
    FROM items LEFT JOIN customers USING (user_id)
)
GROUP BY CUBE (user_segment, department, day_type)
HAVING count(*) > 0
