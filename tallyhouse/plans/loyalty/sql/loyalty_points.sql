-- uses: joined_purchases
SELECT customer_id,
       count(*) AS purchase_count,
       sum(price::BIGINT * if(product_name = 'sushi', 20, 10))::BIGINT AS total_score
FROM joined_purchases
GROUP BY ALL
