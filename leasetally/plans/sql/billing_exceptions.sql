-- billing_exceptions: appended to billing_month.sql
SELECT 'unmapped lease client' AS kind, client_key AS ref, NULL::VARCHAR AS detail,
       count(*)::BIGINT AS rows
FROM countable WHERE client_key NOT IN (SELECT client_key FROM lookup) GROUP BY client_key
UNION ALL
SELECT 'unmapped item client', customer_file_name, NULL, count(*)::BIGINT
FROM item_lines WHERE customer_file_name NOT IN (SELECT client_key FROM lookup)
GROUP BY customer_file_name
UNION ALL
SELECT 'incomplete export', CAST(export_id AS VARCHAR), reason, 1 FROM incomplete
UNION ALL
SELECT 'item rejected', CAST(line_no AS VARCHAR), reason, 1 FROM item_rejects
UNION ALL
SELECT 'unpriced code', lx_type_code, NULL, count(*)::BIGINT
FROM monthly_lines m
WHERE NOT EXISTS (SELECT 1 FROM prices x WHERE x.lx_type_code = m.lx_type_code)
GROUP BY lx_type_code
UNION ALL
SELECT 'uncounted lease', client_key, reason, count(*)::BIGINT
FROM uncounted GROUP BY client_key, reason
