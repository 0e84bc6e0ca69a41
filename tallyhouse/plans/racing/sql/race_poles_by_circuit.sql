SELECT driver, circuit_id, count(driver) AS first_grid_count
FROM race_results
WHERE grid = 1
GROUP BY ALL
