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
m AS (
    SELECT customer_id, date_trunc('month', txn_date)::DATE AS txn_month, SUM(amount)::BIGINT AS month_balance
    FROM s GROUP BY 1, 2
),
mb AS (
    SELECT customer_id, txn_month, month_balance,
           SUM(month_balance) OVER (PARTITION BY customer_id ORDER BY txn_month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS closing_balance
    FROM m
),
g AS (
    SELECT cur.customer_id, cur.txn_month, prev.closing_balance AS opening_balance, cur.closing_balance,
           (cur.closing_balance - prev.closing_balance)::DOUBLE / abs(prev.closing_balance)::DOUBLE AS perc_increase,
           CASE WHEN 20 * (cur.closing_balance - prev.closing_balance) > abs(prev.closing_balance) THEN 1 ELSE 0 END AS flag
    FROM mb cur JOIN mb prev
      ON prev.customer_id = cur.customer_id AND (prev.txn_month + INTERVAL 1 MONTH)::DATE = cur.txn_month
    WHERE prev.closing_balance <> 0
)
SELECT customer_id, txn_month, opening_balance, closing_balance, perc_increase,
       flag::INTEGER AS flag_more_than_5_perc_increase FROM g
