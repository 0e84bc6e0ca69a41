-- uses: parsed_cards
SELECT DISTINCT ON (zipcode, address) * FROM parsed_cards ORDER BY page_id, card_no
