-- uncounted_leases: appended to billing_month.sql
SELECT client_key, export_id, row_no, reason FROM uncounted
