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
a AS (SELECT customer_id, txn_month, SUM(running_balance) // count(*) AS avg_balance FROM rb GROUP BY 1, 2)
SELECT txn_month, SUM(avg_balance)::BIGINT AS total_avg_data_allocated_per_month FROM a GROUP BY 1 ORDER BY 1
