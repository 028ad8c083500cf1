WITH d AS (SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes),
o AS (SELECT * FROM d WHERE end_date IS NULL OR end_date = DATE '9999-12-31'),
r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, region_id, node_id) AS rn,
           count(*) OVER (PARTITION BY customer_id) AS open_intervals
    FROM o
)
SELECT customer_id, region_id, node_id, start_date AS since, open_intervals::BIGINT AS open_intervals FROM r WHERE rn = 1
