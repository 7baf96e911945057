SELECT * EXCLUDE (is_valid) FROM checked_orders WHERE is_valid
