-- uses: parsed_cards
SELECT zipcode, address, page_id, card_no, property_type, interior, city, district,
       area_square_meter, room, monthly_price_euro,
       min(fetched_at::DATE) OVER (PARTITION BY zipcode, address) AS first_seen
FROM parsed_cards
JOIN listing_pages USING (page_id)
QUALIFY row_number() OVER (PARTITION BY zipcode, address ORDER BY page_id, card_no) = 1
