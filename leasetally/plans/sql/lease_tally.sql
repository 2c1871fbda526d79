-- lease_tally: appended to billing_month.sql
SELECT s.client_key, s.lease_status, s.region,
       rc.client_key IS NOT NULL AS regional,
       coalesce(list_contains(rc.domestic_regions, s.region), false) AS domestic,
       s.rejected,
       count(*)::BIGINT AS rows
FROM staged_leases s LEFT JOIN regional_clients rc ON rc.client_key = s.client_key
GROUP BY ALL
