SELECT table_name, _source_file_name AS source_file_name, min(_etl_load_datetime) AS loaded_at, count(*) AS row_count
FROM bronze_rows
GROUP BY ALL
