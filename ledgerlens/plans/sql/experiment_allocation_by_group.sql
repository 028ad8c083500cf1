WITH l AS (
    SELECT DISTINCT customer_id, txn_date, txn_type, txn_amount, id_transaction
    FROM customer_transactions
),
s AS (
    SELECT *,
           CASE WHEN lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) = 'deposit'
                THEN coalesce(txn_amount, 0) ELSE -coalesce(txn_amount, 0) END::BIGINT AS amount
    FROM l
),
rb AS (
    SELECT customer_id, txn_date, id_transaction, amount,
           date_trunc('month', txn_date)::DATE AS txn_month,
           SUM(amount) OVER (PARTITION BY customer_id ORDER BY txn_date, id_transaction
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_balance
    FROM s
),
v AS (
    SELECT customer_id, txn_month, arg_max(running_balance, (txn_date, id_transaction)) AS v1,
           SUM(running_balance) // count(*) AS v2, SUM(running_balance) AS v3
    FROM rb GROUP BY 1, 2
),
c AS (
    SELECT v.txn_month, g.option_id,
           CASE g.option_id WHEN 1 THEN v.v1 WHEN 2 THEN v.v2 WHEN 3 THEN v.v3 END AS value
    FROM v JOIN allocation_groups g ON g.customer_id = v.customer_id
)
SELECT txn_month, option_id, count(*)::BIGINT AS number_of_customers, SUM(value)::BIGINT AS total_allocated,
       SUM(greatest(value, 0))::BIGINT AS total_positive_allocated
FROM c GROUP BY 1, 2
