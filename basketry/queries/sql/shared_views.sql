-- The views that the other statements in this folder build on. They favour plainness over speed.
WITH current_orders AS (
    SELECT
        *,
        CAST(CAST(order_dow AS INTEGER) * 100 + order_hour_of_day AS SMALLINT) AS time_slot_id,
        CAST(CASE lower(rtrim(eval_set, ' ')) WHEN 'prior' THEN 1 WHEN 'train' THEN 2 WHEN 'test' THEN 3 ELSE 0 END
             AS TINYINT) AS order_category_id,
        CASE WHEN order_dow IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
        CASE WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'Morning'
             WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'Afternoon'
             WHEN order_hour_of_day BETWEEN 18 AND 22 THEN 'Evening'
             ELSE 'Night' END AS time_of_day_name
    FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _etl_load_datetime DESC) = 1
),
customers AS (
    SELECT
        user_id,
        count(*) AS total_lifetime_orders,
        max(order_number) AS max_order_sequence,
        avg(days_since_prior_order) AS avg_days_between_orders,
        min(days_since_prior_order) AS min_days_between_orders,
        max(days_since_prior_order) AS max_days_between_orders,
        count(days_since_prior_order) AS orders_with_gap_data,
        CASE WHEN count(*) >= 10 THEN 'High Frequency' WHEN count(*) >= 5 THEN 'Medium Frequency'
             ELSE 'Low Frequency' END AS user_segment
    FROM current_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
named_products AS (
    SELECT product_id, product_name, department, aisle
    FROM products LEFT JOIN departments USING (department_id) LEFT JOIN aisles USING (aisle_id)
),
labelled_lines AS (
    SELECT
        l.*,
        product_name,
        left(coalesce(department, 'Unknown'), 100) AS department,
        left(coalesce(aisle, 'Unknown'), 100) AS aisle,
        CASE WHEN reordered = 1 THEN 1 ELSE 0 END AS is_reorder
    FROM order_products l LEFT JOIN named_products USING (product_id)
),
items AS (
    SELECT l.*, o.* EXCLUDE (order_id, _etl_load_datetime) FROM labelled_lines l JOIN current_orders o USING (order_id)
),
baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_products WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
product_baskets AS (
    SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id
),
basket_total AS (
    SELECT count(DISTINCT order_id) AS total FROM baskets
),
pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS shared
    FROM baskets x JOIN baskets y USING (order_id)
    GROUP BY a, b
    HAVING a <> b AND shared > 10
),
companions AS (
    SELECT a, b, shared, product_name, CAST(row_number() OVER (PARTITION BY a ORDER BY shared DESC, b) AS INTEGER)
        AS rank_no
    FROM pairs JOIN products ON product_id = b
),
numbered_baskets AS (
    SELECT
        order_id,
        user_id,
        row_number() OVER history AS nth,
        lag(order_id) OVER history AS previous_order_id,
        count(*) OVER (PARTITION BY user_id) AS user_baskets
    FROM current_orders
    WHERE user_id IS NOT NULL AND order_number IS NOT NULL AND order_id IN (SELECT order_id FROM baskets)
    WINDOW history AS (PARTITION BY user_id ORDER BY order_number, order_id)
),
basket_lists AS (
    SELECT order_id, list(product_id) AS held FROM baskets GROUP BY order_id
),
steps AS (
    SELECT n.order_id, n.user_id, n.previous_order_id, earlier.held AS earlier, later.held AS later
    FROM numbered_baskets n
    JOIN basket_lists earlier ON earlier.order_id = n.previous_order_id
    JOIN basket_lists later ON later.order_id = n.order_id
),
checked_products AS (
    SELECT
        TRY_CAST(p.product_id AS BIGINT) AS product_id,
        left(p.product_name, 500) AS product_name,
        TRY_CAST(p.aisle_id AS BIGINT) AS aisle_id,
        TRY_CAST(p.department_id AS BIGINT) AS department_id,
        _etl_load_datetime,
        list_bool_and([
            v IS NULL OR (regexp_full_match(v, ' *[+-]?[0-9]+ *') AND TRY_CAST(v AS BIGINT) IS NOT NULL)
            FOR v IN [p.product_id, p.aisle_id, p.department_id]
        ]) AS is_valid
    FROM bronze_products p
),
checked_lines AS (
    SELECT
        TRY_CAST(l.order_id AS BIGINT) AS order_id,
        TRY_CAST(l.product_id AS BIGINT) AS product_id,
        TRY_CAST(l.add_to_cart_order AS INTEGER) AS add_to_cart_order,
        TRY_CAST(l.reordered AS TINYINT) AS reordered,
        _source_file_name,
        _etl_load_datetime,
        list_bool_and([
            v IS NULL OR (regexp_full_match(v, ' *[+-]?[0-9]+ *') AND TRY_CAST(v AS BIGINT) IS NOT NULL)
            FOR v IN [l.order_id, l.product_id, l.add_to_cart_order, l.reordered]
        ])
        AND coalesce(TRY_CAST(l.add_to_cart_order AS BIGINT), 0) BETWEEN -2147483648 AND 2147483647
        AND coalesce(TRY_CAST(l.reordered AS BIGINT), 0) BETWEEN 0 AND 127 AS is_valid
    FROM (FROM bronze_order_products_prior UNION ALL FROM bronze_order_products_train) l
),
checked_orders AS (
    SELECT
        TRY_CAST(o.order_id AS BIGINT) AS order_id,
        TRY_CAST(o.user_id AS BIGINT) AS user_id,
        left(o.eval_set, 50) AS eval_set,
        TRY_CAST(o.order_number AS INTEGER) AS order_number,
        TRY_CAST(o.order_dow AS TINYINT) AS order_dow,
        TRY_CAST(o.order_hour_of_day AS TINYINT) AS order_hour_of_day,
        CASE WHEN regexp_full_match(o.days_since_prior_order, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(TRY_CAST(o.days_since_prior_order AS DOUBLE))
             THEN TRY_CAST(o.days_since_prior_order AS DOUBLE) END AS days_since_prior_order,
        _etl_load_datetime,
        list_bool_and([
            v IS NULL OR (regexp_full_match(v, ' *[+-]?[0-9]+ *') AND TRY_CAST(v AS BIGINT) IS NOT NULL)
            FOR v IN [o.order_id, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day]
        ])
        AND coalesce(TRY_CAST(o.order_number AS BIGINT), 0) BETWEEN -2147483648 AND 2147483647
        AND coalesce(TRY_CAST(o.order_dow AS BIGINT), 0) BETWEEN 0 AND 127
        AND coalesce(TRY_CAST(o.order_hour_of_day AS BIGINT), 0) BETWEEN 0 AND 127 AS is_valid
    FROM bronze_orders o
),
checked_lookups AS (
    SELECT
        table_name,
        TRY_CAST(aisle_id AS BIGINT) AS lookup_id,
        left(aisle, 255) AS lookup_name,
        _etl_load_datetime,
        aisle_id IS NULL OR (regexp_full_match(aisle_id, ' *[+-]?[0-9]+ *') AND lookup_id IS NOT NULL) AS is_valid
    FROM (SELECT 'aisles' AS table_name, * FROM bronze_aisles UNION ALL SELECT 'departments', * FROM bronze_departments)
),
bronze_rows AS (
    SELECT 'bronze_aisles' AS table_name, * FROM bronze_aisles
    UNION ALL BY NAME SELECT 'bronze_departments' AS table_name, * FROM bronze_departments
    UNION ALL BY NAME SELECT 'bronze_products' AS table_name, * FROM bronze_products
    UNION ALL BY NAME SELECT 'bronze_orders' AS table_name, * FROM bronze_orders
    UNION ALL BY NAME SELECT 'bronze_order_products_prior' AS table_name, * FROM bronze_order_products_prior
    UNION ALL BY NAME SELECT 'bronze_order_products_train' AS table_name, * FROM bronze_order_products_train
),
first_headers AS (
    SELECT order_id, min(_etl_load_datetime) AS first_loaded_at FROM order_headers GROUP BY order_id
)
