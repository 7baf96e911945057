SELECT * EXCLUDE (is_valid) FROM checked_products WHERE is_valid
