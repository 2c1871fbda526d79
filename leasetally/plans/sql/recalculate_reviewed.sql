-- recalculate_reviewed: appended to billing_month.sql
, reviewed_rows AS (
    SELECT row_no, customer, lx_type_code, invoice_description,
           CAST(round_even(coalesce(quantity, 0)::DECIMAL(38, 10), 0) AS BIGINT) AS quantity,
           CAST(round_even(coalesce(price, 0)::DECIMAL(38, 10), 4) AS DECIMAL(18, 4)) AS price,
           CAST(round_even(coalesce(lm_quantity, 0)::DECIMAL(38, 10), 0) AS BIGINT) AS lm_quantity,
           CAST(round_even(coalesce(lm_price, 0)::DECIMAL(38, 10), 4) AS DECIMAL(18, 4)) AS lm_price
    FROM analysis_history WHERE period = DATE '2026-11-30' AND lx_type_code IS NOT NULL
),
recalculated AS (
    SELECT row_no, customer, lx_type_code, invoice_description, quantity, price,
           CAST(quantity * price AS DECIMAL(18, 4)) AS total, lm_quantity, lm_price,
           CAST(lm_quantity * lm_price AS DECIMAL(18, 4)) AS lm_total,
           quantity - lm_quantity AS qnty_vs_lm,
           CAST(price - lm_price AS DECIMAL(18, 4)) AS price_vs_lm,
           CAST(quantity * price - lm_quantity * lm_price AS DECIMAL(18, 4)) AS total_vs_lm,
           false AS is_total
    FROM reviewed_rows
)
SELECT * FROM recalculated
UNION ALL
SELECT NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR,
       coalesce(sum(quantity), 0)::BIGINT, NULL::DECIMAL(18, 4),
       coalesce(sum(total), 0)::DECIMAL(18, 4), coalesce(sum(lm_quantity), 0)::BIGINT,
       NULL::DECIMAL(18, 4), coalesce(sum(lm_total), 0)::DECIMAL(18, 4),
       coalesce(sum(qnty_vs_lm), 0)::BIGINT, NULL::DECIMAL(18, 4),
       coalesce(sum(total_vs_lm), 0)::DECIMAL(18, 4), true
FROM recalculated
