-- unrouted_contracts: appended to billing_month.sql
SELECT DISTINCT s.export_id, s.row_no, s.source_key AS feed_key, s.contract_id, s.contract_name
FROM sheet s JOIN remainder m ON m.export_id = s.export_id AND m.row_no = s.row_no
WHERE m.excluded
