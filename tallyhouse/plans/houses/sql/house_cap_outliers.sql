WITH finite AS (
    SELECT * REPLACE (
        if(isfinite(sale_price), sale_price, NULL) AS sale_price,
        if(isfinite(lot_frontage), lot_frontage, NULL) AS lot_frontage
    )
    FROM houses
),
with_cap AS (SELECT *, quantile_cont(sale_price, 0.9) OVER () AS cap FROM finite)
SELECT house_id,
       if(sale_price > cap, cap, sale_price) AS sale_price,
       if(year_built < 1924, 1924, year_built) AS year_built,
       if(lot_frontage > 125, 125, lot_frontage) AS lot_frontage,
       if(lot_area > 17000, 17000, lot_area) AS lot_area,
       if(total_bsmt_sf > 2500, 2500, total_bsmt_sf) AS total_bsmt_sf
FROM with_cap
