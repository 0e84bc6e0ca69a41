WITH trimmed AS (SELECT *, trim(replace(distance, 'km', ''), ' ') AS number FROM runner_orders)
SELECT order_id,
       runner_id,
       if(
           strftime(try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
               = pickup_time AND pickup_time >= '0001',
           try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S'),
           NULL
       ) AS pickup_time,
       if(number SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(number AS DOUBLE), NULL)
           AS distance_km,
       try_cast(regexp_replace(duration, '[^0-9]', '', 'g') AS INT) AS duration_min,
       if(cancellation SIMILAR TO '(Restaurant|Customer) Cancellation', cancellation, NULL)
           AS cancellation
FROM trimmed
