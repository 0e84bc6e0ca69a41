-- uses: counted_itemsets
SELECT array_to_string(head.items, '|') AS antecedents,
       array_to_string(tail.items, '|') AS consequents,
       head.support AS antecedent_support,
       tail.support AS consequent_support,
       whole.support,
       whole.basket_count / head.basket_count AS confidence,
       confidence / tail.support AS lift,
       whole.support - head.support * tail.support AS leverage,
       if(confidence = 1, 'inf'::DOUBLE, (1 - tail.support) / (1 - confidence)) AS conviction
FROM counted_itemsets whole
JOIN counted_itemsets head ON whole.items @> head.items
JOIN counted_itemsets tail
    ON tail.items = [item FOR item IN whole.items IF NOT list_contains(head.items, item)]
WHERE 10 * whole.basket_count >= 3 * head.basket_count
