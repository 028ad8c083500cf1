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
limits AS (
    SELECT d.customer_id, d.balance_date, d.balance,
           greatest(coalesce(e.balance, 0), 0) AS month_end_limit,
           greatest(coalesce(w.total, 0) // 30, 0)::BIGINT AS mean_limit
    FROM daily d
    LEFT JOIN daily e ON e.customer_id = d.customer_id AND e.balance_date = date_trunc('month', d.balance_date)::DATE - 1
    LEFT JOIN (
        SELECT m.customer_id, m.txn_month, SUM(p.balance) AS total
        FROM (SELECT DISTINCT customer_id, date_trunc('month', balance_date)::DATE AS txn_month FROM daily) m
        JOIN daily p ON p.customer_id = m.customer_id AND p.balance_date BETWEEN m.txn_month - 30 AND m.txn_month - 1
        GROUP BY 1, 2
    ) w ON w.customer_id = d.customer_id AND w.txn_month = date_trunc('month', d.balance_date)::DATE
)
SELECT date_trunc('month', balance_date)::DATE AS txn_month, option_id,
       SUM(need)::BIGINT AS needed_data_days, SUM(given)::BIGINT AS allocated_data_days,
       SUM(greatest(given - need, 0))::BIGINT AS excess_data_days,
       SUM(greatest(need - given, 0))::BIGINT AS shortage_data_days
FROM (
    SELECT balance_date, 1 AS option_id, greatest(balance, 0) AS need, month_end_limit AS given FROM limits
    UNION ALL
    SELECT balance_date, 2, greatest(balance, 0), mean_limit FROM limits
)
WHERE balance_date > (SELECT last_day(min(txn_date)) FROM customer_transactions)
GROUP BY 1, 2
