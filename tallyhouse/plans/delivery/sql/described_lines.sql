-- uses: customer_orders_refine
SELECT line.*,
       pizza.entry_name AS pizza_name,
       if(pizza_id = 1, 12, 10) AS price,
       [trim(token, ' ') FOR token IN split(exclusions, ',') IF trim(token, ' ') <> ''] AS left_off,
       [trim(token, ' ') FOR token IN split(extras, ',') IF trim(token, ' ') <> ''] AS added
FROM customer_orders_refine line
LEFT JOIN code_lists pizza ON pizza.list_name = 'pizza' AND pizza.code = line.pizza_id::VARCHAR
