-- uses: located_listings, rent_feature_table, rent_request_validation
WITH areas AS (SELECT code, entry_name FROM code_lists WHERE list_name = 'neighborhood'),
listings AS (
    SELECT entry_name, lat FROM located_listings LEFT JOIN areas ON code = left(zipcode, 4)
),
names AS (SELECT entry_name AS name FROM areas UNION SELECT entry_name FROM listings)
SELECT name AS neighborhood,
       (SELECT count(*) FROM listings WHERE entry_name IS NOT DISTINCT FROM name) AS listings,
       (SELECT count(lat) FROM listings WHERE entry_name IS NOT DISTINCT FROM name) AS located,
       (SELECT count(*) FROM rent_feature_table WHERE neighborhood IS NOT DISTINCT FROM name)
           AS modelled,
       (
           SELECT avg(monthly_price_euro) FROM rent_feature_table
           WHERE neighborhood IS NOT DISTINCT FROM name
       ) AS mean_rent,
       (
           SELECT count(DISTINCT request_id)
           FROM rent_requests JOIN rent_request_validation USING (request_id)
           WHERE is_valid AND neighborhood = name
       ) AS requests
FROM names
