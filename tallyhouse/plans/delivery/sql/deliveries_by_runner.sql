-- uses: runner_delivery_rate
SELECT runner_id, delivered_order FROM runner_delivery_rate WHERE delivered_order > 0
