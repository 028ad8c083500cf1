SELECT count(DISTINCT node_id)::BIGINT AS number_of_nodes FROM customer_nodes
