-- uses: runs_with_lines
SELECT customer_id, pizza_name, count(pizza_name) AS ordered_pizza FROM runs_with_lines GROUP BY ALL
