SELECT * REPLACE (
    nullif(nullif(exclusions, ''), 'null') AS exclusions,
    nullif(nullif(extras, ''), 'null') AS extras
)
FROM customer_orders
