-- uses: spend_values
SELECT a.column_name AS column_a, b.column_name AS column_b,
       count(a.value + b.value) AS pair_count,
       nullif(corr(a.value, b.value), 'nan') AS correlation
FROM spend_values a
JOIN spend_values b ON b.customer_id = a.customer_id AND a.place < b.place
GROUP BY ALL
