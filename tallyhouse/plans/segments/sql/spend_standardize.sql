SELECT customer_id,
       (COLUMNS(* EXCLUDE (customer_id)) - avg(COLUMNS(* EXCLUDE (customer_id))) OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (customer_id))) OVER (), 0), 1)
FROM (SELECT * EXCLUDE (join_date) FROM loyalty_members)
