-- item_rejects: appended to billing_month.sql
SELECT line_no, customer_file_name, description, quantity, reason FROM item_rejects
