SELECT season::VARCHAR AS season, driver, count(driver) AS first_podium_count
FROM race_results
WHERE podium = 1
GROUP BY ALL
