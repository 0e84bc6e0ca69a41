SELECT season::VARCHAR AS season, driver, min(podium) AS best_podium FROM race_results GROUP BY ALL
