-- price_changes: appended to billing_month.sql
SELECT lx_type_code, price, lm_price, min(customer) AS customer,
       CAST(price - lm_price AS DECIMAL(18, 4)) AS price_vs_lm
FROM detail
WHERE price > 0 AND lm_price > 0 AND price <> lm_price
GROUP BY lx_type_code, price, lm_price
