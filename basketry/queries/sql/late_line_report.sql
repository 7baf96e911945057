WITH lags AS (
    SELECT
        CAST(CAST(_etl_load_datetime AS DATE) - CAST(first_loaded_at AS DATE) AS INTEGER) AS lag_days,
        count(*) AS line_count,
        count(DISTINCT order_id) AS order_count
    FROM order_products LEFT JOIN first_headers USING (order_id)
    GROUP BY ALL
)
SELECT
    *,
    (SELECT sum(line_count) FROM lags earlier WHERE earlier.lag_days <= lags.lag_days)
        / (SELECT sum(line_count) FROM lags WHERE lag_days IS NOT NULL) AS cumulative_share
FROM lags
