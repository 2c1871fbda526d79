-- unmapped_customers: appended to billing_month.sql
SELECT 'lease' AS origin, client_key, count(*)::BIGINT AS rows
FROM countable WHERE client_key NOT IN (SELECT client_key FROM lookup)
GROUP BY client_key
UNION ALL
SELECT 'item' AS origin, customer_file_name AS client_key, count(*)::BIGINT AS rows
FROM item_lines WHERE customer_file_name NOT IN (SELECT client_key FROM lookup)
GROUP BY customer_file_name
