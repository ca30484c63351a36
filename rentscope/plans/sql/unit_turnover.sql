WITH pairs AS (
  SELECT unit_id, lease_end,
         LEAD(lease_start) OVER (PARTITION BY unit_id ORDER BY lease_start, tenant_id) AS next_start
  FROM tenants),
g AS (
  SELECT u.property_id, CAST(p.next_start - p.lease_end AS INTEGER) AS gap_days
  FROM pairs p JOIN rental_units u ON u.unit_id = p.unit_id WHERE p.next_start IS NOT NULL)
SELECT property_id, CAST(COUNT(*) AS BIGINT) AS turnovers,
       CAST(ROUND(CAST(AVG(gap_days) AS DECIMAL(30,8)), 1) AS DOUBLE) AS mean_gap_days,
       CAST(MAX(gap_days) AS INTEGER) AS max_gap_days,
       CAST(COUNT(*) FILTER (WHERE gap_days < 0) AS BIGINT) AS overlapping
FROM g GROUP BY property_id
