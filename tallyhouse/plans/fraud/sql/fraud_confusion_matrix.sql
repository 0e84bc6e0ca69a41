SELECT actual, predicted, count(transaction_id) AS transactions
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (actual, predicted)
LEFT JOIN card_transactions ON is_fraud = actual AND if(v14 < -2, 1, 0) = predicted
GROUP BY ALL
