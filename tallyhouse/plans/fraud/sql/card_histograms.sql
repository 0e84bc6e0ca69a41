-- uses: card_values
WITH bins AS (
    SELECT column_name, unnest(range(10))::INT AS bin,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM card_values
    GROUP BY column_name
)
SELECT column_name, bin, low, high,
       count(*) FILTER (least(floor((value - low) * 10 / (high - low)), 9) = bin) AS value_count
FROM bins
JOIN card_values USING (column_name)
WHERE value IS NOT NULL
GROUP BY ALL
