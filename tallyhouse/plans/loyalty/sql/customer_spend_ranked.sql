-- uses: joined_purchases
SELECT row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, customer_id NULLS FIRST)
           AS list_position,
       customer_id,
       sum(price)::BIGINT AS total_sales
FROM joined_purchases
GROUP BY customer_id
