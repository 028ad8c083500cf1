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
),
iv AS (
    SELECT DISTINCT customer_id, region_id, node_id, start_date,
           CASE WHEN end_date = DATE '9999-12-31' THEN NULL ELSE end_date END AS end_date
    FROM customer_nodes
),
pick AS (
    SELECT dense.customer_id, dense.end_of_month,
           arg_min(iv.region_id, (-epoch(iv.start_date), iv.region_id, iv.node_id)) AS region_id,
           arg_min(iv.node_id, (-epoch(iv.start_date), iv.region_id, iv.node_id)) AS node_id
    FROM dense JOIN iv ON iv.customer_id = dense.customer_id AND iv.start_date <= dense.end_of_month
                       AND (iv.end_date IS NULL OR dense.end_of_month <= iv.end_date)
    GROUP BY 1, 2
)
SELECT dense.end_of_month, pick.region_id, pick.node_id, count(*)::BIGINT AS number_of_customers,
       SUM(greatest(dense.closing_balance, 0))::BIGINT AS data_allocated
FROM dense LEFT JOIN pick ON pick.customer_id = dense.customer_id AND pick.end_of_month = dense.end_of_month
GROUP BY 1, 2, 3
