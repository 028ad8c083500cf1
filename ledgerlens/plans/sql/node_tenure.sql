WITH d AS (SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes),
closed AS (
    SELECT *, (end_date - start_date + 1)::BIGINT AS days FROM d
    WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
)
SELECT region_id, customer_id, node_id, SUM(days)::BIGINT AS number_of_days FROM closed GROUP BY 1, 2, 3
