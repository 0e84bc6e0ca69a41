SELECT p.*, menu.entry_name AS product_name, menu.price, m.join_date,
       m.customer_id IS NOT NULL AS is_registered
FROM purchases p
LEFT JOIN code_lists menu ON menu.list_name = 'menu' AND menu.code = p.product_id
LEFT JOIN loyalty_members m ON m.customer_id = p.customer_id
