-- uses: joined_purchases
SELECT customer_id,
       sum(price)::BIGINT AS total_sales,
       count(DISTINCT order_date) AS visited_days,
       sum(price::BIGINT * if(product_name = 'sushi', 20, 10))::BIGINT AS total_score,
       sum((product_name IS NOT NULL)::INT) FILTER (order_date < join_date)::BIGINT
           AS items_before_joining,
       sum(price) FILTER (order_date < join_date)::BIGINT AS spent_before_joining
FROM joined_purchases
GROUP BY ALL
