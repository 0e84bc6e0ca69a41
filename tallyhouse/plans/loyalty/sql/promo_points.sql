-- uses: joined_purchases
SELECT customer_id,
       sum(
           price::BIGINT
           * if(order_date - join_date BETWEEN 0 AND 7 OR product_name = 'sushi', 20, 10)
       )::BIGINT AS total_score
FROM joined_purchases
WHERE is_registered AND order_date <= DATE '2021-01-30'
GROUP BY ALL
