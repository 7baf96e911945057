WITH loaded AS (
    SELECT table_name, CAST(_etl_load_datetime AS DATE) AS load_date, count(*) AS n
    FROM (
        SELECT 'order_headers' AS table_name, _etl_load_datetime FROM order_headers
        UNION ALL SELECT 'order_products', _etl_load_datetime FROM order_products
    )
    GROUP BY ALL
),
calendar AS (
    SELECT table_name, CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE)
        AS load_date
    FROM loaded
    GROUP BY table_name
)
SELECT
    table_name, load_date,
    coalesce(n, 0) AS row_count,
    median(row_count) OVER fortnight AS usual_rows,
    CASE WHEN row_count = 0 THEN 'missing' WHEN 2 * row_count < usual_rows THEN 'low'
         WHEN row_count > 2 * usual_rows THEN 'high' ELSE 'normal' END AS status
FROM calendar LEFT JOIN loaded USING (table_name, load_date)
WINDOW fortnight AS (PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
