SELECT column_name, if(isfinite(cell), cell, NULL) AS value
FROM card_transactions
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (transaction_id))))
