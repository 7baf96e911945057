WITH files AS (
    SELECT file_name, dropped_at, list(coalesce(line_text, '') ORDER BY line_no) AS content
    FROM inbound_lines GROUP BY ALL
)
SELECT
    file_name, dropped_at,
    min(dropped_at) OVER (PARTITION BY file_name, content) AS first_dropped_at,
    len(content) AS line_count
FROM files
QUALIFY dropped_at > first_dropped_at
