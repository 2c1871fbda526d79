-- external_id_collisions: appended to billing_month.sql
SELECT external_id, list_sort(list(DISTINCT customer)) AS customers
FROM invoice_lines GROUP BY external_id HAVING count(DISTINCT customer) >= 2
