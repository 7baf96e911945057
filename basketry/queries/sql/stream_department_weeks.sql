SELECT
    CAST(date_trunc('week', _etl_load_datetime) AS DATE) AS week_start,
    department,
    count(*) AS line_count,
    count(*) FILTER (reordered = 1) AS reordered_lines
FROM labelled_lines
GROUP BY ALL
