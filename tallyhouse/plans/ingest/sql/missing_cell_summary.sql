WITH cells AS (
    SELECT 'purchases' AS table_name, [*COLUMNS(*)] AS is_missing
    FROM (SELECT COLUMNS(*) IS NULL FROM purchases)
    UNION ALL
    SELECT 'loyalty_members', [*COLUMNS(*)] FROM (SELECT COLUMNS(*) IS NULL FROM loyalty_members)
    UNION ALL
    SELECT 'houses', [*COLUMNS(*)]
    FROM (
        SELECT COLUMNS(*) IS NULL
            OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'
        FROM houses
    )
    UNION ALL
    SELECT 'card_transactions', [*COLUMNS(*)]
    FROM (SELECT coalesce(isnan(COLUMNS(*)), true) FROM card_transactions)
)
SELECT table_name,
       count(*) AS row_count,
       max(len(is_missing))::INT AS column_count,
       row_count * column_count AS total_cells,
       sum(list_sum(is_missing::INT[]))::BIGINT AS null_cells,
       100 * null_cells / total_cells AS null_percent
FROM cells
GROUP BY table_name
