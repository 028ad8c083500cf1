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
mb AS (
    SELECT customer_id, txn_month, arg_max(running_balance, (txn_date, id_transaction)) AS closing_balance,
           SUM(running_balance) // count(*) AS avg_balance
    FROM rb GROUP BY 1, 2
)
SELECT txn_month, 1 AS option_id, SUM(closing_balance)::BIGINT AS total_allocated,
       SUM(greatest(closing_balance, 0))::BIGINT AS total_positive_allocated FROM mb GROUP BY 1
UNION ALL
SELECT txn_month, 2, SUM(avg_balance)::BIGINT, NULL::BIGINT FROM mb GROUP BY 1
UNION ALL
SELECT txn_month, 3, SUM(running_balance)::BIGINT, SUM(greatest(running_balance, 0))::BIGINT FROM rb GROUP BY 1
