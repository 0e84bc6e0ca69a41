-- uses: loyalty_report
SELECT customer_id, items_before_joining AS total_item, spent_before_joining AS total_spent
FROM loyalty_report
WHERE items_before_joining IS NOT NULL
