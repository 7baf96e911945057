WITH matches AS (
    SELECT
        l.order_id, l._etl_load_datetime, h._etl_load_datetime AS header_loaded_at, user_id,
        CAST(CAST(order_dow AS INTEGER) * 100 + order_hour_of_day AS SMALLINT) AS time_slot_id
    FROM order_products l JOIN order_headers h ON h.order_id = l.order_id
    WHERE h._etl_load_datetime BETWEEN l._etl_load_datetime - INTERVAL 72 HOURS
        AND l._etl_load_datetime + INTERVAL 72 HOURS
    QUALIFY row_number() OVER (PARTITION BY l.order_id, l._etl_load_datetime ORDER BY h._etl_load_datetime DESC) = 1
)
SELECT
    order_id, product_id, add_to_cart_order,
    _etl_load_datetime AS line_loaded_at,
    header_loaded_at IS NOT NULL AS "matched",
    header_loaded_at, user_id, time_slot_id
FROM order_products LEFT JOIN matches USING (order_id, _etl_load_datetime)
