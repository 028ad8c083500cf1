SELECT customer_id, count(DISTINCT region_id)::BIGINT AS number_of_regions
FROM customer_nodes GROUP BY 1 HAVING count(DISTINCT region_id) > 1
