-- uses: loyalty_points
SELECT customer_id, purchase_count, total_score FROM loyalty_points
