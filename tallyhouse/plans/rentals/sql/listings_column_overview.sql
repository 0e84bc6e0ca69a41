-- uses: listings_refine
WITH placed AS (
    SELECT listings_refine.*, entry_name AS neighborhood
    FROM listings_refine
    LEFT JOIN code_lists ON list_name = 'neighborhood' AND code = left(zipcode, 4)
)
SELECT column_name,
       list_position(names, column_name)::INT AS column_position,
       if(cell.type = 'VARCHAR', 'text', 'numeric') AS kind,
       count(*) AS row_count,
       count(*) FILTER (cell.is_null) AS null_count,
       row_count - null_count AS non_null_count
FROM (
    SELECT json_keys(to_json(placed)) AS names,
           {'type': typeof(COLUMNS(*)), 'is_null': COLUMNS(*) IS NULL}
    FROM placed
) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (names))))
GROUP BY column_name, column_position, kind
