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
)
SELECT date_trunc('month', txn_date)::DATE AS txn_month, count(*)::BIGINT AS late_rows,
       count(DISTINCT customer_id)::BIGINT AS late_customers,
       SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END)::BIGINT AS late_net_amount
FROM acc WHERE received_at::DATE > last_day(txn_date)
GROUP BY 1
