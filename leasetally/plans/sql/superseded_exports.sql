-- superseded_exports: appended to billing_month.sql
SELECT a.export_id, a.client_key, a.kind, a.modified, k.export_id AS kept_export_id
FROM accepted a JOIN kept k ON k.client_key = a.client_key AND k.kind = a.kind
WHERE a.export_id <> k.export_id
