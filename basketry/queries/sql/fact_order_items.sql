SELECT order_id, user_id, time_slot_id, product_id, add_to_cart_order, reordered FROM items
