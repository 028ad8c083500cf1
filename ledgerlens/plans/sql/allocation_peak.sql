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
firsts AS (SELECT customer_id, min(txn_date) AS first_date FROM s GROUP BY 1),
cal AS (
    SELECT f.customer_id, unnest(generate_series(f.first_date::TIMESTAMP, h.horizon::TIMESTAMP, INTERVAL 1 DAY))::DATE AS balance_date
    FROM firsts f, h
),
flows AS (SELECT customer_id, txn_date, SUM(amount) AS flow FROM s, h WHERE txn_date <= h.horizon GROUP BY 1, 2),
daily AS (
    SELECT c.customer_id, c.balance_date,
           SUM(coalesce(f.flow, 0)) OVER (PARTITION BY c.customer_id ORDER BY c.balance_date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS balance
    FROM cal c LEFT JOIN flows f ON f.customer_id = c.customer_id AND f.txn_date = c.balance_date
),
t AS (SELECT balance_date, SUM(greatest(balance, 0)) AS total FROM daily GROUP BY 1)
SELECT date_trunc('month', balance_date)::DATE AS txn_month, max(total)::BIGINT AS peak_data_allocated,
       arg_min(balance_date, (-total, balance_date)) AS peak_date
FROM t GROUP BY 1
