-- stage_leases: appended to billing_month.sql
SELECT period, kind, client_key, export_id, row_no, contract_id, contract_name, lease_status, region
FROM staged
