-- reviewed_total_mismatches: appended to billing_month.sql
SELECT row_no, period, lx_type_code, quantity, price, total, expected,
       CAST(total - expected AS DECIMAL(18, 2)) AS difference
FROM (
    SELECT row_no, period, lx_type_code,
           CAST(round_even(coalesce(quantity, 0)::DECIMAL(38, 10), 0) AS BIGINT) AS quantity,
           CAST(round_even(coalesce(price, 0)::DECIMAL(38, 10), 4) AS DECIMAL(18, 4)) AS price,
           CAST(round_even(round_even(coalesce(total, 0)::DECIMAL(38, 10), 4), 2)
                AS DECIMAL(18, 2)) AS total
    FROM analysis_history WHERE lx_type_code IS NOT NULL
) t, LATERAL (SELECT CAST(round_even(t.quantity * t.price, 2) AS DECIMAL(18, 2)) AS expected)
WHERE total <> expected
