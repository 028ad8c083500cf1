SELECT r.region_name, count(DISTINCT n.node_id)::BIGINT AS number_of_nodes
FROM customer_nodes n LEFT JOIN regions r ON r.region_id = n.region_id GROUP BY 1
