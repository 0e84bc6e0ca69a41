-- uses: basket_matrix, counted_itemsets
WITH rules AS (
    SELECT head.items AS needed, tail.items[1] AS product_name,
           array_to_string(head.items, '|') AS antecedents,
           whole.basket_count / head.basket_count AS confidence,
           confidence / tail.support AS lift
    FROM counted_itemsets whole
    JOIN counted_itemsets tail ON len(tail.items) = 1 AND whole.items @> tail.items
    JOIN counted_itemsets head
        ON head.items = [item FOR item IN whole.items IF item != tail.items[1]]
    WHERE 10 * whole.basket_count >= 3 * head.basket_count
), best AS (
    SELECT customer_id, product_name, antecedents, confidence, lift
    FROM basket_matrix
    JOIN rules ON products @> needed AND NOT list_contains(products, product_name)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, product_name ORDER BY confidence DESC, antecedents
    ) = 1
)
SELECT customer_id, product_name,
       (row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, product_name))::INT
           AS suggestion_rank,
       antecedents, confidence, lift
FROM best
