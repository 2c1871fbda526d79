-- invoice_upload: appended to billing_month.sql
SELECT external_id, date, customer, invoice_description, memo, quantity, price FROM invoice_lines
