SELECT DISTINCT customer_id, entry_name AS item
FROM purchases
JOIN code_lists ON list_name = 'menu' AND code = product_id
WHERE customer_id IS NOT NULL
