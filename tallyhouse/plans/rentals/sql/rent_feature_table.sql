-- uses: priced_listings
WITH with_levels AS (
    SELECT *,
           (SELECT list_sort(list_distinct(list(property_type))) FROM priced_listings) AS types,
           (SELECT list_sort(list_distinct(list(interior))) FROM priced_listings) AS interiors,
           (SELECT list_sort(list_distinct(list(neighborhood))) FROM priced_listings) AS areas
    FROM priced_listings
)
SELECT page_id, card_no, property_type, interior, neighborhood, room, area_square_meter,
       monthly_price_euro,
       [if(level = property_type, 1, 0) FOR level IN types]
           || [if(level = interior, 1, 0) FOR level IN interiors]
           || [if(level = neighborhood, 1, 0) FOR level IN areas]
           || [room, area_square_meter] AS features
FROM with_levels
WHERE area_square_meter < 200 AND monthly_price_euro < 4500 AND room IS NOT NULL
