WITH d AS (SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes),
closed AS (
    SELECT *, (end_date - start_date + 1)::BIGINT AS days FROM d
    WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
),
vals AS (SELECT region_id, SUM(days) AS value FROM closed GROUP BY region_id, customer_id, node_id),
ranked AS (
    SELECT region_id, value,
           (rank() OVER (PARTITION BY region_id ORDER BY value) - 1) AS below,
           count(*) OVER (PARTITION BY region_id) AS n
    FROM vals
),
agg AS (
    SELECT region_id, (SUM(value) // count(*))::BIGINT AS avg_number_of_days_in_node,
       min(value) FILTER (WHERE n >= 2 AND 200 * below >= (99) * (n - 1))::BIGINT AS perc_50th,
       min(value) FILTER (WHERE n >= 2 AND 200 * below >= (159) * (n - 1))::BIGINT AS perc_80th,
       min(value) FILTER (WHERE n >= 2 AND 200 * below >= (189) * (n - 1))::BIGINT AS perc_95th
    FROM ranked GROUP BY 1
)
SELECT r.region_id, r.region_name, a.avg_number_of_days_in_node, a.perc_50th, a.perc_80th, a.perc_95th
FROM regions r LEFT JOIN agg a ON a.region_id = r.region_id
