WITH h AS (SELECT last_day(max(start_date)) AS horizon FROM customer_nodes),
days AS (
    SELECT n.customer_id, n.region_id, n.node_id,
           unnest(generate_series(n.start_date::TIMESTAMP,
                  (CASE WHEN n.end_date IS NULL OR n.end_date = DATE '9999-12-31' OR n.end_date > h.horizon
                        THEN h.horizon ELSE n.end_date END)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS occupancy_date
    FROM customer_nodes n, h
    WHERE n.start_date <= h.horizon
)
SELECT occupancy_date, region_id, node_id, count(DISTINCT customer_id)::BIGINT AS number_of_customers
FROM days GROUP BY 1, 2, 3
