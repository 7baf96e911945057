SELECT
    user_id,
    count(*) AS order_count,
    count(*) - count(number) AS unnumbered,
    count(number) - count(DISTINCT number) AS repeated_numbers,
    coalesce(max(number), 0) - count(DISTINCT number) AS missing_numbers,
    count(*) FILTER ((number = 1) = (days_since_prior_order IS NOT NULL)) AS misplaced_gaps
FROM (SELECT *, if(order_number >= 1, order_number, NULL) AS number FROM current_orders WHERE user_id IS NOT NULL)
GROUP BY user_id
HAVING unnumbered + repeated_numbers + missing_numbers + misplaced_gaps > 0
