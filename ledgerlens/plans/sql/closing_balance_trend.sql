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
fm AS (SELECT date_trunc('month', min(txn_date))::DATE AS first_month FROM customer_transactions),
pts AS (
    SELECT dense.*, datediff('month', fm.first_month, date_trunc('month', dense.end_of_month)::DATE) AS x
    FROM dense, fm
),
sums AS (
    SELECT customer_id, count(*)::HUGEINT AS n, SUM(x)::HUGEINT AS sx, SUM(closing_balance)::HUGEINT AS sy,
           SUM(x::HUGEINT * closing_balance)::HUGEINT AS sxy, SUM(x::HUGEINT * x)::HUGEINT AS sxx,
           arg_max(closing_balance, x) AS last_balance, max(x) AS last_x
    FROM pts GROUP BY 1
)
SELECT customer_id,
       (n * sxy - sx * sy)::DOUBLE / (n * sxx - sx * sx)::DOUBLE AS slope,
       (sy * sxx - sx * sxy)::DOUBLE / (n * sxx - sx * sx)::DOUBLE AS intercept,
       n::BIGINT AS number_of_months
FROM sums WHERE n >= 2
