-- export_reconciliation: appended to billing_month.sql
SELECT k.export_id, k.client_key, k.kind,
       coalesce(r.sheet_rows, 0)::BIGINT AS sheet_rows,
       coalesce(r.sheet_rows - r.distinct_rows, 0)::BIGINT AS copies,
       coalesce(n.unrouted_rows, 0)::BIGINT AS unrouted_rows,
       coalesce(s.staged_rows, 0)::BIGINT AS staged_rows
FROM kept k
LEFT JOIN (SELECT export_id, count(*) AS sheet_rows, count(DISTINCT row_no) AS distinct_rows
           FROM lease_rows GROUP BY export_id) r ON r.export_id = k.export_id
LEFT JOIN (SELECT h.export_id, count(*) AS unrouted_rows FROM sheet h
           WHERE NOT EXISTS (SELECT 1 FROM routed t
                             WHERE t.export_id = h.export_id AND t.row_no = h.row_no)
           GROUP BY h.export_id) n ON n.export_id = k.export_id
LEFT JOIN (SELECT export_id, count(*) AS staged_rows FROM staged GROUP BY export_id) s
       ON s.export_id = k.export_id
