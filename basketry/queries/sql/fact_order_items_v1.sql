SELECT
    order_id, user_id, product_id, time_slot_id, eval_set, order_number, days_since_prior_order,
    add_to_cart_order, reordered
FROM items
