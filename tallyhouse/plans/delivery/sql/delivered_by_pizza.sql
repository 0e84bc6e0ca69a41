-- uses: runs_with_lines
SELECT pizza_name, count(pizza_name) AS delivered_pizza
FROM runs_with_lines
WHERE is_delivered
GROUP BY ALL
