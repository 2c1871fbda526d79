-- repeated_contracts: appended to billing_month.sql
SELECT client_key, export_id, contract_id, count(*)::BIGINT AS rows,
       min(row_no) AS first_row, max(row_no) AS last_row
FROM staged_leases WHERE contract_id IS NOT NULL
GROUP BY client_key, export_id, contract_id HAVING count(*) >= 2
