SELECT customer_id, region_id, node_id, start_date,
       CASE WHEN end_date = DATE '9999-12-31' THEN NULL ELSE end_date END AS end_date
FROM customer_nodes
