-- merged_customers: appended to billing_month.sql
SELECT customer, list_sort(list(client_key)) AS keys
FROM lookup GROUP BY customer HAVING count(*) >= 2
