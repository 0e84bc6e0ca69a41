-- uses: runs_with_lines
SELECT coalesce(sum(price), 0)::BIGINT AS base_sales,
       coalesce(sum(list_sum([if(token = '4', 2, 1) FOR token IN added])), 0)::BIGINT
           AS extras_sales,
       base_sales + extras_sales AS total_sales
FROM runs_with_lines
WHERE is_delivered
