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
c AS (SELECT customer_id, SUM(amount)::BIGINT AS balance, greatest(SUM(amount), 0)::BIGINT AS data_allocated FROM s GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY data_allocated DESC, customer_id) AS rank_no, * FROM c)
SELECT rank_no::INTEGER AS rank_no, customer_id, balance, data_allocated FROM r WHERE rank_no <= 100
