SELECT
    order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order,
    first_loaded_at, _etl_load_datetime AS last_loaded_at
FROM current_orders JOIN first_headers USING (order_id)
