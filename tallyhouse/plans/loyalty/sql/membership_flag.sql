-- uses: joined_purchases
SELECT row_number() OVER (
           ORDER BY order_date NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST
       ) AS transaction_id,
       customer_id, order_date, product_name, price,
       if(order_date >= join_date, 'Y', 'N') AS member
FROM joined_purchases
