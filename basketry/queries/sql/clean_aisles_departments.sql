SELECT * EXCLUDE (is_valid) FROM checked_lookups WHERE is_valid
