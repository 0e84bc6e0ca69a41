SELECT 'product' AS scope, product_id, count(*) AS purchase_count,
       count(DISTINCT customer_id) AS customers
FROM purchases
GROUP BY product_id
UNION ALL
SELECT 'all', NULL, count(*), count(DISTINCT customer_id) FROM purchases
