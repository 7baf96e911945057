SELECT time_slot_id, count(*) AS order_count FROM current_orders GROUP BY time_slot_id
