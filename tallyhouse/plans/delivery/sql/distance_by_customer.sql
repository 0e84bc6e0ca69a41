-- uses: runs_with_lines
SELECT customer_id, avg(distance_km) AS avg_distance_km FROM runs_with_lines GROUP BY ALL
