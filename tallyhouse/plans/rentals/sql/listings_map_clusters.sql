-- uses: listings_map_points
WITH zoomed AS (
    SELECT lat, lng, unnest(generate_series(5, 18))::INT AS zoom
    FROM listings_map_points
    WHERE lat BETWEEN -85 AND 85 AND lng >= -180 AND lng < 180
)
SELECT zoom,
       floor(2 ** zoom * (lng + 180) / 360)::BIGINT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::BIGINT AS tile_y,
       count(*) AS markers, avg(lat) AS lat, avg(lng) AS lng
FROM zoomed
GROUP BY ALL
