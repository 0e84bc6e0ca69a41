WITH checked AS (
    SELECT DISTINCT request_id, [
        if(property_type IN ('House', 'Apartment', 'Studio'), NULL, 'property_type'),
        if(
            interior IN ('Upholstered or furnished', 'Furnished', 'Upholstered', 'Unfernished'),
            NULL, 'interior'
        ),
        if(
            neighborhood IN (SELECT entry_name FROM code_lists WHERE list_name = 'neighborhood'),
            NULL, 'neighborhood'
        ),
        if(room BETWEEN 1 AND 5, NULL, 'room'),
        if(area_square_meter BETWEEN 20 AND 200, NULL, 'area_square_meter')
    ] AS outcomes
    FROM rent_requests
)
SELECT request_id,
       list_count(outcomes) = 0 AS is_valid,
       [rule FOR rule IN outcomes IF rule IS NOT NULL] AS violations
FROM checked
