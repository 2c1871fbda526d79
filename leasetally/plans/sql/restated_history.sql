-- restated_history: appended to billing_month.sql
, reviewed AS (
    SELECT period, lx_type_code, customer, coalesce(quantity, 0) > 0 AS is_prior,
           CAST(round_even(coalesce(quantity, 0)::DECIMAL(38, 10), 0) AS BIGINT) AS q,
           CAST(round_even(coalesce(price, 0)::DECIMAL(38, 10), 4) AS DECIMAL(18, 4)) AS p
    FROM analysis_history WHERE lx_type_code IS NOT NULL
), now AS (
    SELECT period, lx_type_code, min(customer) AS customer, sum(q)::BIGINT AS quantity, sum(q * p)::DECIMAL(18, 4) AS total
    FROM reviewed GROUP BY ALL
), before AS (
    SELECT m.period, r.lx_type_code, min(customer) AS customer, sum(q)::BIGINT AS quantity, sum(q * p)::DECIMAL(18, 4) AS total
    FROM reviewed r JOIN (SELECT DISTINCT period FROM analysis_history) m ON r.period = CAST(date_trunc('month', m.period) AS DATE) - 1
    WHERE is_prior GROUP BY ALL
)
SELECT period, lx_type_code, coalesce(n.customer, b.customer) AS customer,
       coalesce(n.quantity, 0) AS quantity, coalesce(n.total, 0)::DECIMAL(18, 4) AS total,
       coalesce(b.quantity, 0) AS lm_quantity, coalesce(b.total, 0)::DECIMAL(18, 4) AS lm_total,
       coalesce(n.quantity, 0) - coalesce(b.quantity, 0) AS qnty_vs_lm,
       CAST(coalesce(n.total, 0) - coalesce(b.total, 0) AS DECIMAL(18, 4)) AS total_vs_lm
FROM now n FULL JOIN before b USING (period, lx_type_code)
