-- final_analysis: appended to billing_month.sql
SELECT * FROM summary_rows
UNION ALL
SELECT NULL, NULL, coalesce(sum(quantity), 0)::BIGINT, coalesce(sum(price), 0)::DECIMAL(18, 2),
       coalesce(sum(total), 0)::DECIMAL(18, 2), coalesce(sum(lm_quantity), 0)::BIGINT,
       coalesce(sum(lm_price), 0)::DECIMAL(18, 2), coalesce(sum(lm_total), 0)::DECIMAL(18, 2),
       coalesce(sum(qnty_vs_lm), 0)::BIGINT, coalesce(sum(price_vs_lm), 0)::DECIMAL(18, 2),
       coalesce(sum(total_vs_lm), 0)::DECIMAL(18, 2), true
FROM summary_rows
