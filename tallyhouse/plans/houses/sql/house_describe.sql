WITH cells AS (
    SELECT column_name, if(isfinite(cell), cell, NULL) AS value
    FROM houses UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        lot_frontage, lot_area, overall_qual, year_built, mas_vnr_area, total_bsmt_sf,
        living_area, garage_yr_blt, garage_cars, year_sold, sale_price
    ))
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM cells
GROUP BY ALL
