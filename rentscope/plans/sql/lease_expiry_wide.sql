WITH l AS (
  SELECT t.tenant_id, t.full_name, t.lease_start, t.lease_end, t.monthly_rent, t.status, u.unit_number, u.unit_type,
         u.property_id, p.name AS property, p.city, CAST(t.lease_end - DATE '2025-07-01' AS INTEGER) AS d
  FROM tenants t JOIN rental_units u ON u.unit_id = t.unit_id JOIN rental_properties p ON p.property_id = u.property_id
  WHERE t.status = 'Active')
SELECT property_id, property,
       CAST(COUNT(*) FILTER (WHERE d < 0) AS BIGINT) AS already_expired,
       CAST(COUNT(*) FILTER (WHERE d BETWEEN 0 AND 30) AS BIGINT) AS expiring_30d,
       CAST(COUNT(*) FILTER (WHERE d BETWEEN 31 AND 60) AS BIGINT) AS expiring_60d,
       CAST(COUNT(*) FILTER (WHERE d BETWEEN 61 AND 90) AS BIGINT) AS expiring_90d,
       CAST(ROUND(CAST((SUM(CASE WHEN d <= 90 THEN monthly_rent END)) AS DECIMAL(30,8)), 0) AS DOUBLE) AS at_risk_revenue
FROM l GROUP BY property_id, property
