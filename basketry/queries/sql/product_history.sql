WITH loads AS (
    FROM checked_products
    WHERE is_valid AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, _etl_load_datetime
        ORDER BY product_name DESC NULLS LAST, aisle_id DESC NULLS LAST, department_id DESC NULLS LAST
    ) = 1
),
changes AS (
    FROM loads
    WINDOW history AS (PARTITION BY product_id ORDER BY _etl_load_datetime)
    QUALIFY row_number() OVER history = 1
        OR product_name IS DISTINCT FROM lag(product_name) OVER history
        OR aisle_id IS DISTINCT FROM lag(aisle_id) OVER history
        OR department_id IS DISTINCT FROM lag(department_id) OVER history
)
SELECT
    product_id,
    CAST(row_number() OVER history AS INTEGER) AS version_no,
    product_name, aisle_id, department_id,
    _etl_load_datetime AS valid_from,
    lead(_etl_load_datetime) OVER history AS valid_to,
    lead(_etl_load_datetime) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY _etl_load_datetime)
