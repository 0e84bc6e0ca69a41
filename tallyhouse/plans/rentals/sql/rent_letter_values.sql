-- uses: rent_feature_table
WITH sorted AS (
    SELECT column_name, list(value::DOUBLE ORDER BY value) AS items, count(*) AS n
    FROM rent_feature_table
    UNPIVOT (value FOR column_name IN (area_square_meter, monthly_price_euro, room))
    GROUP BY ALL
),
depths AS (
    SELECT *, unnest(generate_series(1, greatest(floor(log2(n))::INT - 3, 1)))::INT AS depth
    FROM sorted
),
places AS (SELECT *, 1 + (n - 1) / 2 ** (depth + 1) AS low, n + 1 - low AS high FROM depths)
SELECT column_name, depth,
       items[floor(low)::INT] * (1 - low % 1) + items[ceil(low)::INT] * (low % 1) AS lower_value,
       items[floor(high)::INT] * (1 - high % 1) + items[ceil(high)::INT] * (high % 1) AS upper_value
FROM places
