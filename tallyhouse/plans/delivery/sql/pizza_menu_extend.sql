SELECT code AS pizza_code, entry_name AS pizza_name, toppings
FROM code_lists
WHERE list_name = 'pizza' AND code <> '3'
UNION ALL
SELECT '3', 'Supreme', '1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12'
