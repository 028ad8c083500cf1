SELECT customer_id, txn_date, lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) AS txn_type,
       txn_amount, id_transaction
FROM (SELECT DISTINCT customer_id, txn_date, txn_type, txn_amount, id_transaction FROM customer_transactions)
