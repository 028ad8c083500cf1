WITH l AS (SELECT DISTINCT * FROM customer_transactions)
SELECT customer_id, date_trunc('month', txn_date)::DATE AS txn_month,
       count(*) FILTER (WHERE lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) = 'deposit')::BIGINT AS number_of_deposit,
       count(*) FILTER (WHERE lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) IN ('purchase', 'withdrawal'))::BIGINT
           AS number_of_purchase_or_withdrawal
FROM l GROUP BY 1, 2
