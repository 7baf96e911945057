WITH verdicts AS (
    SELECT
        _etl_load_datetime,
        unnest(['eval_set', 'order_number', 'order_dow', 'order_hour_of_day', 'days_since_prior_order']) AS column_name,
        unnest([
            lower(rtrim(eval_set, ' ')) IN ('prior', 'train', 'test'), order_number >= 1, order_dow BETWEEN 0 AND 6,
            order_hour_of_day BETWEEN 0 AND 23, days_since_prior_order >= 0
        ]) AS allowed
    FROM order_headers
    UNION ALL
    SELECT _etl_load_datetime, unnest(['add_to_cart_order', 'reordered']),
        unnest([add_to_cart_order >= 1, reordered IN (0, 1)])
    FROM order_products
)
SELECT
    CAST(_etl_load_datetime AS DATE) AS load_date,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (allowed IS NULL) AS null_count,
    count(*) FILTER (NOT allowed) AS invalid_count
FROM verdicts
GROUP BY ALL
