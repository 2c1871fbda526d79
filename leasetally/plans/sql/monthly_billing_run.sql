-- monthly_billing_run: appended to billing_month.sql
, run_rounded AS (
    SELECT customer, invoice_description,
           CAST(round_even(round_even(price::DECIMAL(38, 10), 4), 2) AS DECIMAL(18, 2)) AS price,
           quantity
    FROM detail WHERE customer IS NOT NULL AND invoice_description IS NOT NULL
),
run_summary AS (
    SELECT customer, invoice_description, sum(quantity)::BIGINT AS quantity,
           CAST(round_even(CAST(avg(price) AS DECIMAL(38, 6)), 2) AS DECIMAL(18, 2)) AS price
    FROM run_rounded GROUP BY customer, invoice_description
)
SELECT '2612' || substr(replace(customer, ' ', '_'), 1, 5) AS external_id,
       '12/31/2026' AS date, customer, invoice_description, 'Lease Admin Services' AS memo,
       quantity, price
FROM run_summary WHERE quantity <> 0
