SELECT menu.entry_name AS product_name, count(p.product_id) AS total_count
FROM code_lists menu
LEFT JOIN purchases p ON p.product_id = menu.code
WHERE menu.list_name = 'menu'
GROUP BY menu.entry_name
QUALIFY rank() OVER (ORDER BY count(p.product_id) DESC) = 1
