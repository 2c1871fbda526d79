-- count_reconciliation: appended to billing_month.sql
SELECT c.client_key, c.staged_rows, c.counted_rows, c.uncounted_rows,
       coalesce(b.billed_rows, 0)::BIGINT AS billed_rows
FROM (
    SELECT client_key, count(*)::BIGINT AS staged_rows,
           count(*) FILTER (WHERE lease_status IS NOT NULL
                            AND (NOT is_regional OR region IS NOT NULL))::BIGINT AS counted_rows,
           count(*) FILTER (WHERE lease_status IS NULL
                            OR (is_regional AND region IS NULL))::BIGINT AS uncounted_rows
    FROM countable GROUP BY client_key
) c
LEFT JOIN (SELECT client_key, sum(quantity)::BIGINT AS billed_rows FROM count_lines
           GROUP BY client_key) b ON b.client_key = c.client_key
