-- final_detail: appended to billing_month.sql
SELECT row_no, date, customer, lx_type, lx_type_code, invoice_description, quantity, price, total,
       lm_quantity, lm_price, lm_total, qnty_vs_lm, price_vs_lm, total_vs_lm
FROM rounded_history WHERE period = DATE '2026-11-30'
