-- final_customer_summary: appended to billing_month.sql
SELECT * FROM customer_rows
UNION ALL
SELECT NULL, coalesce(sum(total), 0)::DECIMAL(18, 2), coalesce(sum(lm_total), 0)::DECIMAL(18, 2),
       coalesce(sum(total_vs_lm), 0)::DECIMAL(18, 2), true
FROM customer_rows
