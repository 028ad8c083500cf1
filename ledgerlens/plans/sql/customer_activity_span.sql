WITH l AS (SELECT DISTINCT * FROM customer_transactions)
SELECT customer_id, min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date,
       count(DISTINCT date_trunc('month', txn_date))::BIGINT AS active_months, count(*)::BIGINT AS number_of_transactions
FROM l GROUP BY 1
