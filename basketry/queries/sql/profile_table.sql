WITH counts AS (
    SELECT 'order_headers' AS table_name, * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), n: [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]} AS '\0'
        FROM order_headers
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_products', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), n: [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]} AS '\0'
        FROM order_products
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'products', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), n: [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]} AS '\0'
        FROM products
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'aisles', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), n: [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]} AS '\0'
        FROM aisles
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'departments', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), n: [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]} AS '\0'
        FROM departments
    ) ON COLUMNS(*))
)
SELECT
    table_name,
    name AS column_name,
    CASE value.type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
         ELSE lower(value.type) END AS data_type,
    value.n[1] AS row_count,
    value.n[2] AS non_null_count,
    value.n[3] AS distinct_count
FROM counts
