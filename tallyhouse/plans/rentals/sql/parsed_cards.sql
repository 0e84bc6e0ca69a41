-- uses: listings_extract
WITH pieces AS (
    SELECT *, split(title, ' ') AS words, split(zipcode, ' ') AS place FROM listings_extract
)
SELECT page_id, card_no, title,
       words[1] AS property_type,
       interior,
       if(len(words) > 1, array_to_string(words[2:], ' '), NULL) AS address,
       place[1] || place[2] AS zipcode,
       place[3] AS city,
       if(len(place) > 3, translate(array_to_string(place[4:], ' '), '()', ''), NULL) AS district,
       try_cast(regexp_replace(area, '[^0-9]', '', 'g') AS BIGINT) AS area_square_meter,
       try_cast(regexp_replace(room, '[^0-9]', '', 'g') AS BIGINT) AS room,
       try_cast(regexp_replace(price, '[^0-9]', '', 'g') AS BIGINT) AS monthly_price_euro
FROM pieces
