FROM (
    SELECT
        'order_headers' AS table_name, order_id, CAST(NULL AS BIGINT) AS product_id, _etl_load_datetime AS loaded_at,
        concat_ws(',', if(user_id IS NULL, 'user_id', NULL), if(order_dow IS NULL, 'order_dow', NULL),
                  if(order_hour_of_day IS NULL, 'order_hour_of_day', NULL)) AS null_columns
    FROM order_headers
    UNION ALL
    SELECT
        'order_products', order_id, product_id, _etl_load_datetime,
        concat_ws(',', if(order_id IS NULL, 'order_id', NULL), if(product_id IS NULL, 'product_id', NULL))
    FROM order_products
)
WHERE null_columns <> ''
