-- summary_by_period: appended to billing_month.sql
SELECT * FROM summary_by_period_rows
UNION ALL
SELECT period, NULL, NULL, sum(quantity)::BIGINT, coalesce(sum(price), 0)::DECIMAL(18, 2),
       sum(total)::DECIMAL(18, 2), sum(lm_quantity)::BIGINT,
       coalesce(sum(lm_price), 0)::DECIMAL(18, 2), sum(lm_total)::DECIMAL(18, 2),
       sum(qnty_vs_lm)::BIGINT, sum(price_vs_lm)::DECIMAL(18, 2),
       sum(total_vs_lm)::DECIMAL(18, 2), true
FROM summary_by_period_rows GROUP BY period
