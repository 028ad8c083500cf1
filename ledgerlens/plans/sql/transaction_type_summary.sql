WITH l AS (SELECT DISTINCT * FROM customer_transactions)
SELECT lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) AS transaction_type,
       count(*)::BIGINT AS number_of_transactions, SUM(txn_amount)::BIGINT AS total_amount
FROM l GROUP BY 1
