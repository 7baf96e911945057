SELECT
    table_name,
    count(is_valid) AS rows_read,
    count(*) FILTER (is_valid) AS rows_written,
    count(*) FILTER (NOT is_valid) AS rows_rejected,
    count(DISTINCT lookup_id) FILTER (is_valid) AS distinct_ids
FROM (VALUES ('aisles'), ('departments'), ('products'), ('orders'), ('order_products')) names (table_name)
LEFT JOIN (
    SELECT table_name, lookup_id, is_valid FROM checked_lookups
    UNION ALL SELECT 'products', product_id, is_valid FROM checked_products
    UNION ALL SELECT 'orders', order_id, is_valid FROM checked_orders
    UNION ALL SELECT 'order_products', order_id, is_valid FROM checked_lines
) USING (table_name)
GROUP BY table_name
