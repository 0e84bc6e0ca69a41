SELECT * FROM supply_rows WHERE country NOT IN (home, 'TOT')
UNION ALL
SELECT home, 'import', 'import', 'import',
       sum(if(
           country NOT IN (home, 'TOT') AND isfinite(COLUMNS('^s[0-9]+$')), COLUMNS('^s[0-9]+$'), 0
       ))
FROM supply_rows
GROUP BY home
