SELECT 'hour' AS grain, hour(order_time)::INT AS day_hour, NULL::VARCHAR AS day_name,
       count(pizza_id) AS total_count
FROM customer_orders
GROUP BY day_hour
UNION ALL
SELECT 'weekday', NULL, dayname(order_time), count(pizza_id)
FROM customer_orders
GROUP BY dayname(order_time)
