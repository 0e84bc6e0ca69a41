WITH parsed AS (
    SELECT *, regexp_extract(url, '/apartments/([^/]+)/page-([0-9]{1,9})$', ['town', 'number'])
        AS parts
    FROM listing_pages
)
SELECT page_id, url, nullif(parts.town, '') AS town, try_cast(parts.number AS INT) AS page_number
FROM parsed
