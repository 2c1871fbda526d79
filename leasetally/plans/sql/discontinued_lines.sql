-- discontinued_lines: appended to billing_month.sql
SELECT lx_type_code, sum(lm_quantity)::BIGINT AS lm_quantity,
       sum(lm_quantity * lm_price)::DECIMAL(18, 4) AS lm_total
FROM prior p
WHERE NOT EXISTS (SELECT 1 FROM monthly_lines m WHERE m.lx_type_code = p.lx_type_code)
GROUP BY lx_type_code
