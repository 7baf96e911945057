SELECT table_name, _source_file_name AS source_file_name, column_name, raw_value, count(*) AS row_count
FROM bronze_rows UNPIVOT (raw_value FOR column_name IN (
    aisle_id, department_id, product_id, order_id, user_id, order_number, add_to_cart_order,
    order_dow, order_hour_of_day, reordered
))
WHERE NOT regexp_full_match(raw_value, ' *[+-]?[0-9]+ *') OR CASE
    WHEN suffix(column_name, '_id') THEN TRY_CAST(raw_value AS BIGINT) IS NULL
    WHEN column_name IN ('order_number', 'add_to_cart_order') THEN TRY_CAST(raw_value AS INTEGER) IS NULL
    ELSE coalesce(TRY_CAST(raw_value AS TINYINT), -1) < 0 END
GROUP BY ALL
