SELECT home, country, sector_code, using_sector, amount
FROM supply_rows UNPIVOT INCLUDE NULLS (amount FOR using_sector IN (COLUMNS('^s[0-9]+$')))
