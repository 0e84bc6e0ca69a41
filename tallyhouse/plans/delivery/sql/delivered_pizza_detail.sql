-- uses: runs_with_lines, order_ratings
SELECT customer_id, order_id, runner_id, score, order_time, pickup_time,
       wait AS order_pickup_diff_minute,
       duration_min,
       count(*) FILTER (is_line) OVER (PARTITION BY order_id) AS total_number_pizza,
       60 * distance_km / nullif(duration_min, 0) AS speed_km_per_hour
FROM runs_with_lines
LEFT JOIN order_ratings USING (order_id)
WHERE is_delivered
