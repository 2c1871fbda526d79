-- price_proposals: appended to billing_month.sql
, codes AS (
    SELECT lx_type_code, min(customer) AS customer FROM monthly_lines
    WHERE lx_type_code NOT IN (SELECT lx_type_code FROM prices) GROUP BY lx_type_code
), former AS (
    SELECT c.lx_type_code, 'former name' AS source, m.lx_type_code AS source_code, m.invoice_description, m.price
    FROM codes c JOIN lookup l USING (customer) JOIN names_ok n ON n.client_key = l.client_key AND n.customer <> c.customer
    JOIN price_matrix m ON m.lx_type_code = n.customer || substr(c.lx_type_code, length(c.customer) + 1)
), reviewed AS (
    SELECT lx_type_code, 'last reviewed' AS source, lx_type_code AS source_code, invoice_description, price
    FROM analysis_history WHERE period < DATE '2026-12-31' AND invoice_description IS NOT NULL AND price IS NOT NULL
    QUALIFY period = max(period) OVER (PARTITION BY lx_type_code)
)
SELECT DISTINCT lx_type_code, customer, source, source_code, invoice_description,
       CAST(round_even(price::DECIMAL(38, 10), 4) AS DECIMAL(18, 4)) AS price
FROM codes LEFT JOIN (FROM former WHERE price IS NOT NULL UNION ALL FROM reviewed) USING (lx_type_code)
