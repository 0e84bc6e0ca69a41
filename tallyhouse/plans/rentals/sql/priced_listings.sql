-- uses: listings_refine
SELECT listing.* REPLACE (
           if(interior IN ('Not Mentioned', 'Shell'), 'Unfernished', interior) AS interior
       ),
       left(zipcode, 4) AS zipcode_num,
       area.entry_name AS neighborhood
FROM listings_refine listing
LEFT JOIN code_lists area ON area.list_name = 'neighborhood' AND area.code = left(zipcode, 4)
WHERE monthly_price_euro IS NOT NULL
