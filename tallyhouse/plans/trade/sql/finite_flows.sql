-- uses: supply_to_long
SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount),
       country <> home AND country <> 'TOT' AS is_import,
       country = 'TOT' AND sector_code = 'GO' AS is_production
FROM supply_to_long
