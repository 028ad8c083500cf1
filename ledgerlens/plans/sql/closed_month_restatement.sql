WITH d AS (
    SELECT feed_ref, customer_ref, txn_date, txn_type, txn_amount, received_at, count(*) AS copies
    FROM txn_feed GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY feed_ref ORDER BY received_at NULLS FIRST, customer_ref NULLS LAST,
                                 txn_date NULLS LAST, txn_type NULLS LAST, txn_amount NULLS LAST) = 1 AS is_first
    FROM d
),
t AS (
    SELECT *, regexp_replace(customer_ref, '^\s+|\s+$', '', 'g') AS c,
           regexp_replace(txn_date, '^\s+|\s+$', '', 'g') AS dt,
           lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) AS ty,
           regexp_replace(txn_amount, '^\s+|\s+$', '', 'g') AS am
    FROM r
),
v AS (
    SELECT *,
           CASE WHEN NOT coalesce(regexp_full_match(c, '[0-9]{1,18}'), false) THEN 'bad_customer'
                WHEN NOT coalesce(regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
                                  AND year(try_strptime(dt, '%Y-%m-%d')) >= 1, false) THEN 'bad_date'
                WHEN NOT coalesce(ty IN ('deposit', 'purchase', 'withdrawal'), false) THEN 'bad_type'
                WHEN NOT coalesce(regexp_full_match(am, '[0-9]+')
                                  AND (length(ltrim(am, '0')) < 10
                                       OR (length(ltrim(am, '0')) = 10 AND ltrim(am, '0') <= '2147483647')), false)
                     THEN 'bad_amount'
           END AS reason
    FROM t
),
acc AS (
    SELECT feed_ref, c::BIGINT AS customer_id, try_strptime(dt, '%Y-%m-%d')::DATE AS txn_date, ty AS txn_type,
           am::INTEGER AS txn_amount, timezone('UTC', received_at) AS received_at
    FROM v WHERE is_first AND reason IS NULL
),
h AS (SELECT last_day(max(txn_date)) AS horizon FROM customer_transactions),
added AS (
    SELECT customer_id, txn_date, txn_type, txn_amount,
           ((SELECT max(id_transaction) FROM customer_transactions)
            + row_number() OVER (ORDER BY received_at, feed_ref))::BIGINT AS id_transaction
    FROM acc
),
merged AS (
    SELECT customer_id, txn_date, txn_type, txn_amount, id_transaction FROM customer_transactions
    UNION ALL SELECT * FROM added
),
old_s AS (
    SELECT *, CASE WHEN lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) = 'deposit'
                   THEN coalesce(txn_amount, 0) ELSE -coalesce(txn_amount, 0) END::BIGINT AS amount
    FROM (SELECT DISTINCT customer_id, txn_date, txn_type, txn_amount, id_transaction FROM customer_transactions) x, h
    WHERE txn_date <= h.horizon
),
old_f AS (SELECT customer_id, date_trunc('month', min(txn_date))::DATE AS first_month FROM old_s GROUP BY 1),
old_cm AS (
    SELECT f.customer_id,
           last_day(unnest(generate_series(f.first_month::TIMESTAMP, date_trunc('month', h.horizon)::TIMESTAMP, INTERVAL 1 MONTH))::DATE) AS end_of_month
    FROM old_f f, h
),
old AS (
    SELECT cm.customer_id, cm.end_of_month, SUM(s.amount)::BIGINT AS closing_balance
    FROM old_cm cm JOIN old_s s ON s.customer_id = cm.customer_id AND s.txn_date <= cm.end_of_month
    GROUP BY 1, 2
),
new_s AS (
    SELECT *, CASE WHEN lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) = 'deposit'
                   THEN coalesce(txn_amount, 0) ELSE -coalesce(txn_amount, 0) END::BIGINT AS amount
    FROM (SELECT DISTINCT customer_id, txn_date, txn_type, txn_amount, id_transaction FROM merged) x, h
    WHERE txn_date <= h.horizon
),
new_f AS (SELECT customer_id, date_trunc('month', min(txn_date))::DATE AS first_month FROM new_s GROUP BY 1),
new_cm AS (
    SELECT f.customer_id,
           last_day(unnest(generate_series(f.first_month::TIMESTAMP, date_trunc('month', h.horizon)::TIMESTAMP, INTERVAL 1 MONTH))::DATE) AS end_of_month
    FROM new_f f, h
),
new AS (
    SELECT cm.customer_id, cm.end_of_month, SUM(s.amount)::BIGINT AS closing_balance
    FROM new_cm cm JOIN new_s s ON s.customer_id = cm.customer_id AND s.txn_date <= cm.end_of_month
    GROUP BY 1, 2
)
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id, coalesce(o.end_of_month, n.end_of_month) AS end_of_month,
       o.closing_balance AS old_closing_balance, n.closing_balance AS new_closing_balance,
       (coalesce(n.closing_balance, 0) - coalesce(o.closing_balance, 0))::BIGINT AS difference
FROM old o FULL OUTER JOIN new n ON o.customer_id = n.customer_id AND o.end_of_month = n.end_of_month
WHERE o.closing_balance IS DISTINCT FROM n.closing_balance
