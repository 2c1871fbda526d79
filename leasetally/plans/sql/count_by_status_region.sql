-- count_by_status_region: appended to billing_month.sql
SELECT client_key, lease_status, region, lx_type, quantity FROM by_region
