-- uses: priced_listings
WITH levels AS (
    SELECT monthly_price_euro AS rent,
           unnest(['property_type', 'interior', 'room', 'zipcode_num', 'neighborhood', 'area'])
               AS feature,
           unnest([
               property_type, interior, room::VARCHAR, zipcode_num, neighborhood,
               (area_square_meter - area_square_meter % 10)::VARCHAR
           ]) AS level,
           property_type
    FROM priced_listings
)
SELECT feature, level, if(feature = 'area', property_type, NULL) AS hue,
       count(*) AS listings, avg(rent) AS mean_rent, min(rent) AS min_rent, max(rent) AS max_rent
FROM levels
WHERE level IS NOT NULL
GROUP BY ALL
