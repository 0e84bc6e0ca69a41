-- uses: spend_values
WITH ranges AS (
    SELECT *, min(value) OVER own AS low, max(value) OVER own AS high
    FROM spend_values
    WHERE value IS NOT NULL
    WINDOW own AS (PARTITION BY place)
),
binned AS (
    SELECT *, if(low = high, 5, least(floor((value - low) * 10 / (high - low)), 9))::INT AS bin
    FROM ranges
)
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b,
       count(*) AS row_count
FROM binned a
JOIN binned b ON b.customer_id = a.customer_id AND a.place < b.place
GROUP BY ALL
