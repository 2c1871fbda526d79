-- invoice_total_mismatch: appended to billing_month.sql
SELECT customer, invoice_description, quantity, price, total, invoiced,
       CAST(invoiced - total AS DECIMAL(18, 2)) AS difference
FROM (SELECT *, CAST(round_even(quantity * price, 2) AS DECIMAL(18, 2)) AS invoiced
      FROM summary_rows)
WHERE invoiced <> total
