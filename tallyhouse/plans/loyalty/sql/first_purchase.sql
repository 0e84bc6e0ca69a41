-- uses: joined_purchases
SELECT DISTINCT ON (customer_id) customer_id, order_date, product_name
FROM joined_purchases
WHERE order_date IS NOT NULL
ORDER BY order_date, product_name NULLS LAST
