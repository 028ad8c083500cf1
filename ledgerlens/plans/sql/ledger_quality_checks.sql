WITH t AS (
    SELECT *, lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) AS canon FROM customer_transactions
),
later AS (
    SELECT d.txn_date, (SELECT min(id_transaction) FROM customer_transactions x WHERE x.txn_date > d.txn_date) AS min_later
    FROM (SELECT DISTINCT txn_date FROM customer_transactions) d
)
SELECT 'repeated_row' AS check_name,
       ((SELECT count(*) FROM customer_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_transactions)))::BIGINT AS rows_found
UNION ALL SELECT 'null_type', count(*) FILTER (WHERE txn_type IS NULL) FROM t
UNION ALL SELECT 'noncanonical_type', count(*) FILTER (WHERE txn_type NOT IN ('deposit', 'purchase', 'withdrawal')
                                                    AND canon IN ('deposit', 'purchase', 'withdrawal')) FROM t
UNION ALL SELECT 'unknown_type', count(*) FILTER (WHERE txn_type IS NOT NULL AND canon NOT IN ('deposit', 'purchase', 'withdrawal')) FROM t
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE txn_amount IS NULL) FROM t
UNION ALL SELECT 'zero_amount', count(*) FILTER (WHERE txn_amount = 0) FROM t
UNION ALL SELECT 'late_posting', count(*) FILTER (WHERE t.id_transaction > later.min_later)
          FROM t JOIN later ON later.txn_date = t.txn_date
