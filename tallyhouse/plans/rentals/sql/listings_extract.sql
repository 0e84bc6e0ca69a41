-- Covers the site's own template and the entities that it uses. The tests also hold the
-- extraction to an HTML parser and to hand-made cases of other markup.
WITH sections AS (
    SELECT page_id,
           regexp_extract_all(
               regexp_replace(html, '(?s)<!--.*?-->|<script.*?</script>', '', 'g'),
               '(?s)<section[^>]*[ "'']listing-search-item--for-rent[ "''][^>]*>(.*?)</section>',
               1
           ) AS cards
    FROM listing_pages
),
cards AS (
    SELECT page_id, generate_subscripts(cards, 1)::INT AS card_no, unnest(cards) AS card
    FROM sections
),
marked_up AS (
    SELECT page_id, card_no,
           regexp_extract(card, '(?s)__link--title[ "][^>]*>(.*?)</a>', 1) AS title,
           regexp_extract(card, '(?s)__sub-title[ "][^>]*>(.*?)</div>', 1) AS zipcode,
           regexp_extract(card, '(?s)__price[ "][^>]*>(.*?)</div>', 1) AS price,
           regexp_extract(card, '(?s)--surface-area[ "][^>]*>(.*?)</li>', 1) AS area,
           regexp_extract(card, '(?s)--number-of-rooms[ "][^>]*>(.*?)</li>', 1) AS room,
           regexp_extract(card, '(?s)--interior[ "][^>]*>(.*?)</li>', 1) AS interior
    FROM cards
),
texts AS (
    SELECT page_id, card_no,
           regexp_replace(COLUMNS(* EXCLUDE (page_id, card_no)), '<[^>]*>', '', 'g')
               .replace('&nbsp;', chr(160))
               .replace('&eacute;', 'é')
               .replace('&#039;', '''')
               .replace('&#178;', '²')
               .replace('&#8364;', '€')
               .replace('&amp;', '&')
               .regexp_replace('^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
    FROM marked_up
)
SELECT page_id, card_no,
       nullif(title, '') AS title,
       nullif(zipcode, '') AS zipcode,
       nullif(price, '') AS price,
       nullif(area, '') AS area,
       nullif(room, '') AS room,
       if(interior = '', 'Not Mentioned', interior) AS interior
FROM texts
