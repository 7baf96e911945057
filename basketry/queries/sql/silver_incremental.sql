WITH typed (table_name, loaded_at, is_valid, id, has_null) AS (
    SELECT table_name, _etl_load_datetime, is_valid, lookup_id, lookup_id IS NULL OR lookup_name IS NULL
    FROM checked_lookups
    UNION ALL
    SELECT 'products', _etl_load_datetime, is_valid, product_id,
           product_id IS NULL OR product_name IS NULL OR aisle_id IS NULL OR department_id IS NULL
    FROM checked_products
    UNION ALL
    SELECT 'orders', _etl_load_datetime, is_valid, order_id,
           order_id IS NULL OR user_id IS NULL OR eval_set IS NULL OR order_number IS NULL OR order_dow IS NULL
           OR order_hour_of_day IS NULL OR days_since_prior_order IS NULL
    FROM checked_orders
    UNION ALL
    SELECT 'order_products', _etl_load_datetime, is_valid, order_id,
           order_id IS NULL OR product_id IS NULL OR add_to_cart_order IS NULL OR reordered IS NULL
    FROM checked_lines
)
SELECT
    table_name,
    loaded_at,
    count(*) FILTER (is_valid) AS rows_written,
    count(*) FILTER (NOT is_valid) AS rows_rejected,
    count(DISTINCT id) FILTER (is_valid) AS distinct_ids,
    count(*) FILTER (is_valid AND has_null) AS rows_with_nulls
FROM typed
GROUP BY table_name, loaded_at
