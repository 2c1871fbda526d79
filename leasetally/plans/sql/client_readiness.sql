-- client_readiness: appended to billing_month.sql
SELECT k.client_key,
       coalesce(s.staged_rows, 0)::BIGINT AS staged_rows,
       coalesce(s.rejected, false) AS rejected,
       l.client_key IS NOT NULL AS named,
       coalesce(c.lines, 0)::BIGINT AS lines,
       coalesce(c.priced_lines, 0)::BIGINT AS priced_lines
FROM (SELECT client_key FROM customer_names WHERE client_key IS NOT NULL
      UNION SELECT client_key FROM staged_leases) k
LEFT JOIN (SELECT client_key, count(*) AS staged_rows, bool_or(rejected) AS rejected
           FROM staged_leases GROUP BY client_key) s ON s.client_key = k.client_key
LEFT JOIN lookup l ON l.client_key = k.client_key
LEFT JOIN (SELECT client_key, count(*) AS lines,
                  count(*) FILTER (WHERE lx_type_code IN (SELECT lx_type_code FROM prices))
                      AS priced_lines
           FROM count_lines GROUP BY client_key) c ON c.client_key = k.client_key
