-- uses: prep_time_by_order
SELECT runner_id, trunc(avg(pickup_duration_min))::BIGINT AS avg_pickup_min
FROM prep_time_by_order
JOIN runner_orders USING (order_id)
GROUP BY ALL
