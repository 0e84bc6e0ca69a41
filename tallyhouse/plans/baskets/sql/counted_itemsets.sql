-- uses: basket_items
WITH RECURSIVE held (customer_id, items) AS (
    SELECT DISTINCT customer_id, []::VARCHAR[] FROM basket_items
    UNION ALL
    SELECT customer_id, list_append(items, item)
    FROM held
    JOIN basket_items USING (customer_id)
    WHERE len(items) = 0 OR item > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY items, item)
        >= 3 * (SELECT count(DISTINCT customer_id) FROM basket_items)
)
SELECT items, count(*) AS basket_count,
       count(*) / (SELECT count(DISTINCT customer_id) FROM basket_items) AS support
FROM held
WHERE len(items) > 0
GROUP BY items
