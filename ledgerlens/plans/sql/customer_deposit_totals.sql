WITH l AS (SELECT DISTINCT * FROM customer_transactions)
SELECT customer_id, count(*)::BIGINT AS number_of_deposits, SUM(txn_amount)::BIGINT AS total_amount
FROM l
WHERE lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) = 'deposit'
GROUP BY 1
