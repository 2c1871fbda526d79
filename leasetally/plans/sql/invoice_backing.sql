-- invoice_backing: appended to billing_month.sql
, leases AS (
    SELECT c.*, l.customer, l.customer || '_' || lease_status || CASE
               WHEN NOT is_regional THEN '' WHEN list_contains(domestic_regions, region) THEN ' - Domestic'
               ELSE ' - International - ' || region END AS lx_type_code
    FROM countable c JOIN lookup l USING (client_key)
    WHERE lease_status IS NOT NULL AND (NOT is_regional OR region IS NOT NULL)
)
SELECT customer, invoice_description, client_key, export_id, leases.row_no, contract_id, contract_name, lease_status,
       count(*) AS times, coalesce(sum(price), 0)::DECIMAL(18, 4) AS amount
FROM leases JOIN prices USING (lx_type_code) LEFT JOIN prior USING (lx_type_code)
WHERE invoice_description IS NOT NULL GROUP BY ALL
