SELECT customer_id, count(DISTINCT order_date) AS visited_days FROM purchases GROUP BY ALL
