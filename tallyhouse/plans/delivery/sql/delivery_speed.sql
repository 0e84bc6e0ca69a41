-- uses: runner_orders_refine
SELECT order_id, runner_id, 60 * distance_km / nullif(duration_min, 0) AS speed_km_per_hour
FROM runner_orders_refine
