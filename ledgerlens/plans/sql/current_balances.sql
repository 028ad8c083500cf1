WITH l AS (
    SELECT DISTINCT customer_id, txn_date, txn_type, txn_amount, id_transaction
    FROM customer_transactions
),
s AS (
    SELECT *,
           CASE WHEN lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) = 'deposit'
                THEN coalesce(txn_amount, 0) ELSE -coalesce(txn_amount, 0) END::BIGINT AS amount
    FROM l
)
SELECT customer_id, SUM(amount)::BIGINT AS balance, greatest(SUM(amount), 0)::BIGINT AS data_allocated,
       max(txn_date) AS last_txn_date
FROM s WHERE txn_date <= (SELECT max(txn_date) FROM customer_transactions)
GROUP BY 1
