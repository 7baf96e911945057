WITH firsts AS (
    SELECT order_id, if(user_segment = 'High Frequency', 1, 0) AS loyal
    FROM numbered_baskets JOIN customers USING (user_id)
    WHERE nth = 1
)
SELECT
    product_id, product_name,
    count(*) AS customer_count,
    avg(loyal) AS loyal_rate,
    avg(loyal) / (SELECT nullif(avg(loyal), 0) FROM firsts) AS lift
FROM firsts JOIN baskets USING (order_id) LEFT JOIN products USING (product_id)
GROUP BY product_id, product_name
HAVING count(*) >= 5
