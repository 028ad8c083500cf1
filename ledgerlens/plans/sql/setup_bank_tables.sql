SELECT 'regions' AS table_name, count(*)::BIGINT AS rows_written FROM regions
UNION ALL SELECT 'customer_nodes', count(*) FROM customer_nodes
UNION ALL SELECT 'customer_transactions', count(*) FROM customer_transactions
