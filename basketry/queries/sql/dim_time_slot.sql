SELECT DISTINCT time_slot_id, order_dow, order_hour_of_day, day_type, time_of_day_name
FROM current_orders
WHERE time_slot_id IS NOT NULL
