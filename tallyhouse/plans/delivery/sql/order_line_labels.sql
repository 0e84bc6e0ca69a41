-- uses: described_lines
SELECT * EXCLUDE (pizza_name, price, left_off, added),
       CASE
           WHEN pizza_id IS DISTINCT FROM 1 THEN pizza_name
           WHEN left_off @> ['4', '1'] AND added @> ['6', '9']
               THEN 'Meat Lovers - Exclude Cheese, Bacon - Extra Mushroom, Peppers'
           WHEN added @> ['1'] THEN 'Meat Lovers - Extra Bacon'
           WHEN left_off @> ['3'] THEN 'Meat Lovers - Exclude Beef'
           ELSE pizza_name
       END AS order_item
FROM described_lines
