WITH spans AS (
    SELECT *, lead(since) OVER (PARTITION BY order_id ORDER BY since) AS until
    FROM (SELECT DISTINCT order_id, user_id, _etl_load_datetime AS since FROM order_headers)
),
moments AS (
    SELECT user_id, since AS valid_from FROM spans UNION SELECT user_id, until FROM spans WHERE until IS NOT NULL
),
states AS (
    SELECT
        user_id,
        valid_from,
        count(*) FILTER (since <= valid_from AND coalesce(valid_from < until, true)) AS held,
        CASE WHEN held >= 10 THEN 'High Frequency' WHEN held >= 5 THEN 'Medium Frequency'
             WHEN held >= 1 THEN 'Low Frequency' END AS user_segment
    FROM moments JOIN spans USING (user_id)
    GROUP BY user_id, valid_from
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
    FROM (
        FROM states
        QUALIFY user_segment IS DISTINCT FROM lag(user_segment) OVER (PARTITION BY user_id ORDER BY valid_from)
    )
)
SELECT
    user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY valid_from) AS INTEGER) AS version_no,
    user_segment,
    held AS orders_at_start,
    valid_from,
    valid_to
FROM periods
WHERE user_segment IS NOT NULL
