WITH l AS (
  SELECT t.tenant_id, t.full_name, t.lease_start, t.lease_end, t.monthly_rent, t.status, u.unit_number, u.unit_type,
         u.property_id, p.name AS property, p.city, CAST(t.lease_end - DATE '2025-07-01' AS INTEGER) AS d
  FROM tenants t JOIN rental_units u ON u.unit_id = t.unit_id JOIN rental_properties p ON p.property_id = u.property_id
  WHERE t.status = 'Active')
SELECT tenant_id, property, unit_number, unit_type, full_name AS tenant, lease_start, lease_end, d AS days_to_expiry,
       monthly_rent, status
FROM l WHERE d BETWEEN 0 AND 90
