-- uses: listings_refine, geocoder_reply_locations
WITH postcodes AS (
    SELECT DISTINCT ON (zipcode) zipcode, lat, lng
    FROM geocoder_reply_locations
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    ORDER BY reply_id
)
SELECT * FROM listings_refine LEFT JOIN postcodes USING (zipcode)
