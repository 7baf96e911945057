SELECT
    order_id, user_id, previous_order_id,
    CAST(len(list_intersect(earlier, later)) AS INTEGER) AS kept,
    CAST(len(later) - kept AS INTEGER) AS added,
    CAST(len(earlier) - kept AS INTEGER) AS dropped,
    kept / (kept + added + dropped) AS overlap
FROM steps
