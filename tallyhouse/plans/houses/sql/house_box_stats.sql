WITH cells AS (
    SELECT column_name, if(isfinite(cell), cell, NULL) AS value
    FROM (
        SELECT *, if(total_bsmt_sf > 2500, 2500, total_bsmt_sf) AS total_bsmt_sf_capped FROM houses
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        sale_price, year_built, lot_frontage, lot_area, total_bsmt_sf, total_bsmt_sf_capped
    ))
),
boxes AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM cells
    GROUP BY ALL
),
placed AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_within
    FROM cells JOIN boxes USING (column_name)
)
SELECT column_name, q1, median, q3,
       min(value) FILTER (is_within) AS whisker_low,
       max(value) FILTER (is_within) AS whisker_high,
       count(*) FILTER (NOT is_within) AS outliers
FROM placed
GROUP BY ALL
