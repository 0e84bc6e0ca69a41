-- uses: runs_with_lines
SELECT customer_id,
       if(coalesce(exclusions, extras) IS NULL, 'No changes', 'Changed') AS pizza_change,
       count(*) AS total_count
FROM runs_with_lines
WHERE is_delivered AND is_line
GROUP BY ALL
