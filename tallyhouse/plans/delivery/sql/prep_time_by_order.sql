-- uses: runs_with_lines
SELECT order_id, count(pizza_id) AS pizza_count_in_order,
       trunc(avg(wait))::BIGINT AS pickup_duration_min
FROM runs_with_lines
GROUP BY ALL
