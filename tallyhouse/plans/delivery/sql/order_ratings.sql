SELECT order_id, score FROM runner_orders WHERE score IS NOT NULL
