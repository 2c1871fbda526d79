-- count_by_status: appended to billing_month.sql
SELECT client_key, lease_status, quantity FROM by_status
