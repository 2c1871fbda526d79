-- customer_history: appended to billing_month.sql
SELECT period, customer, total, lm_total, total_vs_lm FROM customer_by_period_rows
