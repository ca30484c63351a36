WITH l AS (
  SELECT DISTINCT unit_id, tenant_id, lease_start, monthly_rent FROM tenants WHERE unit_id IS NOT NULL),
p AS (
  SELECT unit_id, monthly_rent AS rent,
         LEAD(monthly_rent) OVER (PARTITION BY unit_id
                                  ORDER BY lease_start ASC NULLS FIRST, tenant_id ASC NULLS FIRST,
                                           monthly_rent ASC NULLS FIRST) AS next_rent
  FROM l),
c AS (
  SELECT u.property_id, u.unit_type, p.next_rent - p.rent AS change,
         CASE WHEN p.rent <> 0 THEN (p.next_rent - p.rent) / p.rent * 100 END AS change_pct
  FROM p JOIN rental_units u ON u.unit_id = p.unit_id
  WHERE p.rent IS NOT NULL AND p.next_rent IS NOT NULL)
SELECT property_id, unit_type, CAST(COUNT(*) AS BIGINT) AS pairs,
       CAST(ROUND(CAST(AVG(change) AS DECIMAL(30,8)), 2) AS DOUBLE) AS mean_change,
       CAST(ROUND(CAST(AVG(change_pct) AS DECIMAL(30,8)), 2) AS DOUBLE) AS mean_change_pct,
       CAST(COUNT(*) FILTER (WHERE change > 0) AS BIGINT) AS increases,
       CAST(COUNT(*) FILTER (WHERE change < 0) AS BIGINT) AS decreases
FROM c GROUP BY property_id, unit_type
