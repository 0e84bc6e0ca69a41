SELECT customer_id,
       unnest(range(8)) AS place,
       unnest([
           'channel_code', 'region_code', 'fresh', 'milk', 'grocery', 'frozen', 'detergents_paper',
           'delicassen'
       ]) AS column_name,
       unnest([
           channel_code, region_code, fresh, milk, grocery, frozen, detergents_paper, delicassen
       ])::DOUBLE AS value
FROM loyalty_members
