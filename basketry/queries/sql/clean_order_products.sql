SELECT * EXCLUDE (is_valid) REPLACE (left(_source_file_name, 255) AS _source_file_name)
FROM checked_lines WHERE is_valid
