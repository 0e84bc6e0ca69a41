WITH priced AS (
    SELECT sale_price AS actual,
           living_area * sum(sale_price) OVER area / sum(living_area) OVER area AS predicted
    FROM houses
    WHERE isfinite(sale_price) AND living_area > 0
    WINDOW area AS (PARTITION BY neighborhood)
)
SELECT count(*) AS house_count,
       avg((predicted - actual) ** 2) AS mse,
       sqrt(mse) AS rmse,
       1 - mse / nullif(var_pop(actual), 0) AS r2,
       covar_pop(predicted, actual) / nullif(var_pop(actual), 0) AS slope,
       avg(predicted) - slope * avg(actual) AS intercept
FROM priced
