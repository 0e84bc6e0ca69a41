-- uses: located_listings
SELECT page_id, card_no, zipcode, address, lat, lng FROM located_listings
