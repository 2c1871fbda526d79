-- monthly_lines: appended to billing_month.sql
SELECT customer, date, lx_type, lx_type_code, quantity FROM monthly_lines
