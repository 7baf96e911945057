SELECT
    CAST(len(held) AS INTEGER) AS basket_size,
    count(*) AS basket_count,
    count(*) / sum(count(*)) OVER () AS basket_share,
    sum(count(*)) OVER (ORDER BY basket_size) / sum(count(*)) OVER () AS cumulative_share
FROM basket_lists
GROUP BY basket_size
