SELECT *, row_number() OVER (ORDER BY txn_date, id_transaction)::BIGINT AS seq_id
FROM (SELECT DISTINCT customer_id, txn_date, txn_type, txn_amount, id_transaction FROM customer_transactions)
