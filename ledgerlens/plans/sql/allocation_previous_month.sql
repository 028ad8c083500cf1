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
h AS (SELECT last_day(max(txn_date)) AS horizon FROM customer_transactions),
firsts AS (SELECT customer_id, date_trunc('month', min(txn_date))::DATE AS first_month FROM s GROUP BY 1),
cm AS (
    SELECT f.customer_id,
           last_day(unnest(generate_series(f.first_month::TIMESTAMP, date_trunc('month', h.horizon)::TIMESTAMP, INTERVAL 1 MONTH))::DATE) AS end_of_month
    FROM firsts f, h
),
dense AS (
    SELECT cm.customer_id, cm.end_of_month, SUM(s.amount)::BIGINT AS closing_balance
    FROM cm JOIN s ON s.customer_id = cm.customer_id AND s.txn_date <= cm.end_of_month, h
    WHERE s.txn_date <= h.horizon
    GROUP BY 1, 2
)
SELECT (date_trunc('month', end_of_month) + INTERVAL 1 MONTH)::DATE AS txn_month,
       SUM(closing_balance)::BIGINT AS total_data_allocated_per_month,
       SUM(greatest(closing_balance, 0))::BIGINT AS total_positive_data_allocated_per_month
FROM dense, h
WHERE end_of_month < date_trunc('month', h.horizon)
GROUP BY 1
