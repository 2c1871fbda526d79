-- renamed_customers: appended to billing_month.sql
SELECT client_key, list(customer ORDER BY last_line) AS names,
       arg_max(customer, last_line) AS used
FROM (SELECT client_key, customer, max(line_no) AS last_line
      FROM names_ok GROUP BY client_key, customer)
GROUP BY client_key HAVING count(*) >= 2
