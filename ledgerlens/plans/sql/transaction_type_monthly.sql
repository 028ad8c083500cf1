WITH l AS (SELECT DISTINCT * FROM customer_transactions)
SELECT date_trunc('month', txn_date)::DATE AS txn_month,
       lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) AS transaction_type,
       count(*)::BIGINT AS number_of_transactions, SUM(txn_amount)::BIGINT AS total_amount,
       count(DISTINCT customer_id)::BIGINT AS number_of_customers
FROM l GROUP BY 1, 2
