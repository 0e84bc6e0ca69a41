-- uses: house_cells
SELECT column_name, column_position,
       if(type = 'VARCHAR', 'text', 'numeric') AS kind,
       count(*) AS row_count,
       count(*) FILTER (text IS NULL OR type = 'DOUBLE' AND text LIKE '%nan') AS null_count,
       row_count - null_count AS non_null_count
FROM house_cells
GROUP BY column_name, column_position, kind
