-- unused_prices: appended to billing_month.sql
SELECT lx_type_code, count(*)::BIGINT AS rows
FROM price_matrix x
WHERE lx_type_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM monthly_lines m WHERE m.lx_type_code = x.lx_type_code)
  AND NOT EXISTS (SELECT 1 FROM prior p WHERE p.lx_type_code = x.lx_type_code)
GROUP BY lx_type_code
