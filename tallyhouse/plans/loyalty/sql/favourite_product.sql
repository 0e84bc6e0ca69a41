-- uses: joined_purchases
SELECT customer_id, product_name, count(product_name) AS order_count
FROM joined_purchases
GROUP BY customer_id, product_name
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY count(product_name) DESC) = 1
