WITH l AS (SELECT DISTINCT * FROM customer_transactions),
a AS (
    SELECT customer_id, date_trunc('month', txn_date)::DATE AS txn_month,
           count(*) FILTER (WHERE lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) = 'deposit') AS deposits,
           count(*) FILTER (WHERE lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) IN ('purchase', 'withdrawal')) AS spends
    FROM l GROUP BY 1, 2
)
SELECT txn_month, count(*)::BIGINT AS number_of_customers FROM a WHERE deposits >= 1 AND spends >= 1 GROUP BY 1
