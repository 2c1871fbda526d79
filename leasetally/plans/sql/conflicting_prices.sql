-- conflicting_prices: appended to billing_month.sql
SELECT lx_type_code, count(*)::BIGINT AS rows,
       coalesce(list_sort(list(DISTINCT CAST(round_even(price::DECIMAL(38, 10), 4)
                                             AS DECIMAL(18, 4)))
                          FILTER (WHERE price IS NOT NULL)), []) AS prices,
       coalesce(list_sort(list(DISTINCT invoice_description)
                          FILTER (WHERE invoice_description IS NOT NULL)), []) AS descriptions
FROM price_matrix WHERE lx_type_code IS NOT NULL
GROUP BY lx_type_code
HAVING count(*) >= 2 AND count(DISTINCT row(price, invoice_description)) >= 2
