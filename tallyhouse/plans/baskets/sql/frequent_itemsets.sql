-- uses: counted_itemsets
SELECT array_to_string(items, '|') AS itemset, len(items)::INT AS item_count, basket_count, support
FROM counted_itemsets
