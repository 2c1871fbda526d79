-- reject_incomplete_exports: appended to billing_month.sql
SELECT export_id, client_key, reason FROM incomplete
