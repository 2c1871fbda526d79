-- repeated_type_codes: appended to billing_month.sql
SELECT lx_type_code, line_rows, prior_rows, price_rows,
       (CASE WHEN line_rows > 0 AND prior_rows > 0 THEN line_rows * prior_rows
             ELSE line_rows + prior_rows END * greatest(price_rows, 1))::BIGINT AS detail_rows
FROM (
    SELECT coalesce(a.lx_type_code, b.lx_type_code, c.lx_type_code) AS lx_type_code,
           coalesce(a.n, 0)::BIGINT AS line_rows, coalesce(b.n, 0)::BIGINT AS prior_rows,
           coalesce(c.n, 0)::BIGINT AS price_rows
    FROM (SELECT lx_type_code, count(*) AS n FROM monthly_lines GROUP BY 1) a
    FULL JOIN (SELECT lx_type_code, count(*) AS n FROM prior GROUP BY 1) b
        ON b.lx_type_code = a.lx_type_code
    FULL JOIN (SELECT lx_type_code, count(*) AS n FROM prices GROUP BY 1) c
        ON c.lx_type_code = coalesce(a.lx_type_code, b.lx_type_code)
)
WHERE line_rows > 1 OR prior_rows > 1 OR price_rows > 1
