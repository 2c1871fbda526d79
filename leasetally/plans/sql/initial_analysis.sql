-- initial_analysis: appended to billing_month.sql
SELECT * FROM detail
UNION ALL
SELECT NULL::DATE, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR,
       coalesce(sum(quantity), 0)::BIGINT, NULL::DECIMAL(18, 4),
       coalesce(sum(total), 0)::DECIMAL(18, 4),
       coalesce(sum(lm_quantity), 0)::BIGINT, NULL::DECIMAL(18, 4),
       coalesce(sum(lm_total), 0)::DECIMAL(18, 4),
       coalesce(sum(qnty_vs_lm), 0)::BIGINT, NULL::DECIMAL(18, 4),
       coalesce(sum(total_vs_lm), 0)::DECIMAL(18, 4), true
FROM detail
