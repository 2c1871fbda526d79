-- item_lines: appended to billing_month.sql
SELECT line_no, customer, date, lx_type, lx_type_code, quantity FROM item_lines
