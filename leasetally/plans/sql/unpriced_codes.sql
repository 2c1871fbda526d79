-- unpriced_codes: appended to billing_month.sql
SELECT lx_type_code, min(customer) AS customer, sum(quantity)::BIGINT AS quantity,
       count(*)::BIGINT AS lines
FROM monthly_lines m
WHERE NOT EXISTS (SELECT 1 FROM prices x WHERE x.lx_type_code = m.lx_type_code)
GROUP BY lx_type_code
