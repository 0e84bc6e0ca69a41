-- uses: finite_flows
WITH sectors AS (
    SELECT home, using_sector,
           max(amount) FILTER (is_production) AS production,
           coalesce(sum(amount) FILTER (is_import), 0) AS imports,
           round_even(sum(production) OVER (PARTITION BY home), 0) AS total_production
    FROM finite_flows
    GROUP BY home, using_sector
    HAVING bool_or(is_production)
)
SELECT home, code AS sector_code, entry_name AS sector_name, group_code AS aggregate_sector,
       group_name AS aggregate_sector_name, production, imports,
       round_even(10000 * imports / nullif(production, 0), 0) / 100 AS import_dependency,
       production / nullif(total_production, 0) AS sector_share
FROM sectors
JOIN code_lists ON list_name = 'sector' AND code = using_sector
