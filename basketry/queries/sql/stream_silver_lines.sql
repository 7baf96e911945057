SELECT
    _source_file_name AS source_file_name,
    count(*) FILTER (is_valid) AS rows_written,
    count(*) FILTER (NOT is_valid) AS rows_rejected,
    count(DISTINCT order_id) FILTER (is_valid) AS order_count
FROM checked_lines
GROUP BY ALL
