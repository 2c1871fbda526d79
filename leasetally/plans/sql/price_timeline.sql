-- price_timeline: appended to billing_month.sql
, billed AS (
    SELECT lx_type_code, CAST(round_even(coalesce(price, 0)::DECIMAL(38, 10), 4) AS DECIMAL(18, 4)) AS price, period,
           CAST(round_even(quantity::DECIMAL(38, 10), 0) AS BIGINT) AS quantity, year(period) * 12 + month(period) AS month
    FROM analysis_history WHERE lx_type_code IS NOT NULL AND quantity <> 0
), marked AS (
    SELECT *, coalesce(month - lag(month) OVER w > 1, true) AS starts FROM billed WINDOW w AS (PARTITION BY lx_type_code, price ORDER BY month)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY lx_type_code, price ORDER BY month) AS span FROM marked
)
SELECT lx_type_code, price, min(period) AS from_period, max(period) AS to_period,
       count(DISTINCT month) AS months, sum(quantity)::BIGINT AS quantity
FROM numbered GROUP BY lx_type_code, price, span
