WITH tokens AS (
    SELECT entry_name AS pizza_name, trim(unnest(split(toppings, ',')), ' ') AS token
    FROM code_lists
    WHERE list_name = 'pizza' AND toppings <> 'null'
)
SELECT pizza_name, topping.entry_name AS topping_name
FROM tokens
LEFT JOIN code_lists topping ON topping.list_name = 'topping' AND topping.code = token
WHERE token <> ''
