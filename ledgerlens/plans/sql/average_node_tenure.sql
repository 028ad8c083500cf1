WITH d AS (SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes),
closed AS (
    SELECT *, (end_date - start_date + 1)::BIGINT AS days FROM d
    WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
),
p AS (SELECT customer_id, node_id, SUM(days) AS days FROM closed GROUP BY 1, 2)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE (sign(SUM(days)) * ((2 * abs(SUM(days)) + count(*)) // (2 * count(*))))::BIGINT END AS avg_number_of_days_in_node
FROM p
