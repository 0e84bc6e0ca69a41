-- uses: finite_flows
SELECT home, using_sector, country,
       coalesce(sum(amount), 0) AS imports,
       row_number() OVER (PARTITION BY home, using_sector ORDER BY imports DESC, country)::INT
           AS origin_rank
FROM finite_flows
WHERE is_import
GROUP BY home, using_sector, country
