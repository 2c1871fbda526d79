-- largest_variances: appended to billing_month.sql
SELECT rank, customer, total, lm_total, total_vs_lm FROM (
    SELECT CAST(row_number() OVER (ORDER BY abs(total_vs_lm) DESC, customer) AS INTEGER) AS rank,
           customer, total, lm_total, total_vs_lm
    FROM customer_rows
) WHERE rank <= 20
