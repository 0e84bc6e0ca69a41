-- uses: runs_with_lines
WITH deliveries AS (
    SELECT order_id, distance_km, sum(price) AS sales
    FROM runs_with_lines
    WHERE is_delivered
    GROUP BY ALL
)
SELECT coalesce(sum(sales) FILTER (distance_km IS NOT NULL), 0)::BIGINT AS total_sales,
       coalesce(sum(0.3 * distance_km), 0) AS travel_expense,
       total_sales - travel_expense AS net_income,
       count(*) - count(distance_km) AS skipped_orders
FROM deliveries
