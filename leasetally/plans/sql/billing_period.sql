-- billing_period: appended to billing_month.sql
SELECT export_id, modified,
       CAST(date_trunc('month', CAST(modified AS DATE) + INTERVAL 5 DAY) - INTERVAL 1 DAY AS DATE)
           AS period
FROM lease_exports
