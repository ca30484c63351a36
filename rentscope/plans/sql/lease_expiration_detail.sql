WITH l AS (
  SELECT t.tenant_id, t.full_name, t.lease_start, t.lease_end, t.monthly_rent, t.status, u.unit_number, u.unit_type,
         u.property_id, p.name AS property, p.city, CAST(t.lease_end - DATE '2025-07-01' AS INTEGER) AS d
  FROM tenants t JOIN rental_units u ON u.unit_id = t.unit_id JOIN rental_properties p ON p.property_id = u.property_id
  WHERE t.status = 'Active'),
detail AS (
  SELECT tenant_id, property, city, full_name AS tenant, unit_number, unit_type, monthly_rent, lease_end,
         d AS days_to_expiry, CASE WHEN d < 0 THEN 'Expired' WHEN d <= 30 THEN '0-30 Days' WHEN d <= 60 THEN '31-60 Days' ELSE '61-90 Days' END AS expiry_bucket, status
  FROM l WHERE d <= 90)
SELECT * FROM detail
