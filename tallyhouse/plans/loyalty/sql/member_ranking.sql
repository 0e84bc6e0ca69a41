-- uses: membership_flag
SELECT * EXCLUDE (transaction_id),
       if(member = 'Y', rank() OVER (PARTITION BY customer_id, member ORDER BY order_date), NULL)
           AS ranking
FROM membership_flag
