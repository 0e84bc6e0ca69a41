-- uses: located_listings
SELECT page_id, card_no, lat, lng,
       concat('Price: ', monthly_price_euro, '<br>Room: ', room) AS popup
FROM located_listings
WHERE lat IS NOT NULL AND lng IS NOT NULL
