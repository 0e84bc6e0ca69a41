-- uses: finite_flows
WITH totals AS (
    SELECT home,
           round_even(coalesce(sum(amount) FILTER (is_import), 0), 0)::BIGINT AS total_import,
           round_even(sum(coalesce(amount, 0)) FILTER (is_production), 0)::BIGINT
               AS total_production
    FROM finite_flows
    GROUP BY ALL
)
SELECT *,
       round_even(100 * total_import / nullif(total_production, 0), 0)::BIGINT
           AS total_country_dependency,
       round_even(1000 * total_import / nullif(total_production, 0), 0) / 10 AS map_dependency,
       format('{:,} millions of US$', total_production) AS production_text
FROM totals
