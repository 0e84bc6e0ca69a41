-- uses: sector_dependency
SELECT home,
       (2 - grouping(aggregate_sector_name) - grouping(sector_name))::INT AS depth,
       aggregate_sector_name, sector_name,
       sum(production) AS production,
       sum(production * import_dependency) / sum(production) AS import_dependency
FROM sector_dependency
WHERE production > 0 AND sector_code <> 's20'
GROUP BY home, ROLLUP (aggregate_sector_name, sector_name)
