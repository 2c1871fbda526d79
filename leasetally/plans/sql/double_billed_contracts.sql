-- double_billed_contracts: appended to billing_month.sql
SELECT export_id, row_no, any_value(contract_id) AS contract_id,
       any_value(contract_name) AS contract_name, list_sort(list(client_key)) AS targets
FROM staged
WHERE kind = 'lease' AND source_key IN (SELECT feed_key FROM routing_rules)
GROUP BY export_id, row_no HAVING count(*) >= 2
