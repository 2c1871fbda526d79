-- count_lease_exports: appended to billing_month.sql
SELECT count(*) FILTER (WHERE accepted AND kind = 'lease')::BIGINT AS lease_files,
       count(*) FILTER (WHERE accepted AND kind = 'equipment')::BIGINT AS equipment_files,
       count(DISTINCT client_key) FILTER (WHERE accepted AND kind = 'lease')::BIGINT AS lease_clients,
       count(*) FILTER (WHERE NOT accepted)::BIGINT AS ignored_files
FROM (
    SELECT m.*, coalesce(title IS NOT NULL AND ends_with(fname, '.xlsx')
                         AND NOT starts_with(fname, '~$'), false) AS accepted
    FROM manifest m
)
