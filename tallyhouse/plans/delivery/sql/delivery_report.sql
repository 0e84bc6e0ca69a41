-- uses: runs_with_lines
SELECT (SELECT count(pizza_id) FROM customer_orders) AS order_count,
       (SELECT count(DISTINCT customer_id) FROM customer_orders) AS unique_customer_order,
       (
           SELECT count(pizza_id) FROM runs_with_lines WHERE is_delivered
           GROUP BY order_id ORDER BY 1 DESC LIMIT 1
       ) AS max_delivered_pizza,
       count(exclusions || extras) FILTER (is_delivered) AS exclu_extra_count,
       max(duration_min) - min(duration_min) AS max_min_diff,
       coalesce(sum(price) FILTER (is_delivered), 0)::BIGINT AS total_sales
FROM runs_with_lines
