-- uses: runner_orders_refine, described_lines
SELECT run.*,
       line.* EXCLUDE (order_id),
       run.cancellation IS NULL AS is_delivered,
       line.order_id IS NOT NULL AS is_line,
       (epoch(date_trunc('minute', pickup_time) - date_trunc('minute', order_time)) / 60)::BIGINT
           AS wait
FROM runner_orders_refine run
LEFT JOIN described_lines line ON line.order_id = run.order_id
