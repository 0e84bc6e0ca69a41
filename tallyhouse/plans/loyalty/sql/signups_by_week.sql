SELECT (1 + len([
           day
           FOR day IN generate_series(
               make_date(year(join_date), 1, 2), join_date, INTERVAL 1 DAY
           )
           IF isodow(day) = 5
       ]))::INT AS week_num,
       count(*) AS register_count
FROM loyalty_members
GROUP BY ALL
