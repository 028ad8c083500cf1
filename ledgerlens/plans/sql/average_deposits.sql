WITH l AS (SELECT DISTINCT * FROM customer_transactions),
d AS (
    SELECT customer_id, count(*) AS n, SUM(txn_amount) AS t FROM l
    WHERE lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) = 'deposit' GROUP BY 1
)
SELECT (SUM(n) // count(n))::BIGINT AS avg_number_of_deposit, (SUM(t) // count(t))::BIGINT AS avg_total_amount_deposit FROM d
