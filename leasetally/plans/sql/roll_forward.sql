-- roll_forward: appended to billing_month.sql
SELECT row_no, lx_type_code, lm_quantity, lm_price FROM prior
