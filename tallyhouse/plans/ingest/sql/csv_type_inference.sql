-- uses: house_cells
WITH fields AS (
    SELECT *, if(type = 'DOUBLE' AND text SIMILAR TO '-?(nan|inf)', NULL, nullif(text, '')) AS field
    FROM house_cells
)
SELECT column_name, column_position,
       CASE
           WHEN bool_and(field SIMILAR TO '[+-]?[0-9]+') THEN 'integer'
           WHEN bool_and(field SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN 'floating'
           ELSE 'text'
       END AS inferred_kind,
       count(field) AS non_null_count
FROM fields
GROUP BY ALL
