-- uses: runner_orders_refine
SELECT runner_id,
       count(*) AS total_order,
       count(*) - count(cancellation) AS delivered_order,
       100 * delivered_order / total_order AS delivery_percentage
FROM runner_orders_refine
GROUP BY runner_id
