WITH f AS (SELECT customer_id, date_trunc('month', min(txn_date))::DATE AS m FROM customer_transactions GROUP BY 1),
n AS (SELECT m AS txn_month, count(*) AS new_customers FROM f GROUP BY 1)
SELECT txn_month, new_customers::BIGINT AS new_customers,
       (SELECT count(*) FROM f WHERE f.m <= n.txn_month)::BIGINT AS total_customers
FROM n
