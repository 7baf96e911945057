SELECT
    order_id,
    count(*) AS line_count,
    count(*) - count(place) AS unplaced,
    count(place) - count(DISTINCT place) AS repeated_positions,
    coalesce(max(place), 0) - count(DISTINCT place) AS missing_positions
FROM (SELECT *, if(add_to_cart_order >= 1, add_to_cart_order, NULL) AS place
      FROM order_products WHERE order_id IS NOT NULL)
GROUP BY order_id
HAVING unplaced + repeated_positions + missing_positions > 0
