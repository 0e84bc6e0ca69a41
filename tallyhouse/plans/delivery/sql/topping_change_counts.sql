-- uses: described_lines
WITH tokens AS (
    SELECT 'extras' AS list_kind, unnest(added) AS token FROM described_lines
    UNION ALL
    SELECT 'exclusions', unnest(left_off) FROM described_lines
)
SELECT list_kind, topping.entry_name AS topping_name, count(topping.entry_name) AS topping_count
FROM tokens
LEFT JOIN code_lists topping ON topping.list_name = 'topping' AND topping.code = token
GROUP BY ALL
