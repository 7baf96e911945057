SELECT
    order_id, user_id, time_slot_id, product_id, add_to_cart_order, reordered,
    greatest(_etl_load_datetime, first_loaded_at) AS available_at
FROM items JOIN first_headers USING (order_id)
