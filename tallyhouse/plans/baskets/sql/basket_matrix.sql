-- uses: basket_items
WITH baskets AS (
    SELECT customer_id, list(item ORDER BY item) AS products,
           (SELECT list(DISTINCT item ORDER BY item) FROM basket_items) AS names
    FROM basket_items
    GROUP BY customer_id
)
SELECT customer_id, products,
       array_to_string([if(list_contains(products, name), '1', '0') FOR name IN names], '') AS flags
FROM baskets
