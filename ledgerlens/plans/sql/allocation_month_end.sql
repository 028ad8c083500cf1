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
m AS (
    SELECT customer_id, date_trunc('month', txn_date)::DATE AS txn_month, SUM(amount)::BIGINT AS month_balance
    FROM s GROUP BY 1, 2
),
mb AS (
    SELECT customer_id, txn_month, month_balance,
           SUM(month_balance) OVER (PARTITION BY customer_id ORDER BY txn_month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS closing_balance
    FROM m
)
SELECT txn_month, SUM(closing_balance)::BIGINT AS total_data_allocated_per_month,
       SUM(CASE WHEN closing_balance < 0 THEN 0 ELSE closing_balance END)::BIGINT AS total_positive_data_allocated_per_month
FROM mb GROUP BY 1 ORDER BY 1
