WITH pr AS (SELECT DISTINCT * FROM rental_properties),
un AS (SELECT DISTINCT * FROM rental_units),
te AS (SELECT DISTINCT * FROM tenants),
rr AS (SELECT DISTINCT * FROM rent_roll),
mt AS (SELECT DISTINCT * FROM maintenance),
oc AS (SELECT DISTINCT * FROM occupancy_monthly),
orphans AS (
  SELECT 'rental_units.property_id' AS relationship, property_id AS key_value, COUNT(*) AS n FROM un
  WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM rental_properties WHERE property_id IS NOT NULL) GROUP BY property_id
  UNION ALL
  SELECT 'tenants.unit_id', unit_id, COUNT(*) FROM te
  WHERE unit_id IS NOT NULL AND unit_id NOT IN (SELECT unit_id FROM rental_units WHERE unit_id IS NOT NULL) GROUP BY unit_id
  UNION ALL
  SELECT 'rent_roll.tenant_id', tenant_id, COUNT(*) FROM rr
  WHERE tenant_id IS NOT NULL AND tenant_id NOT IN (SELECT tenant_id FROM tenants WHERE tenant_id IS NOT NULL) GROUP BY tenant_id
  UNION ALL
  SELECT 'rent_roll.unit_id', unit_id, COUNT(*) FROM rr
  WHERE unit_id IS NOT NULL AND unit_id NOT IN (SELECT unit_id FROM rental_units WHERE unit_id IS NOT NULL) GROUP BY unit_id
  UNION ALL
  SELECT 'rent_roll.property_id', property_id, COUNT(*) FROM rr
  WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM rental_properties WHERE property_id IS NOT NULL) GROUP BY property_id
  UNION ALL
  SELECT 'maintenance.unit_id', unit_id, COUNT(*) FROM mt
  WHERE unit_id IS NOT NULL AND unit_id NOT IN (SELECT unit_id FROM rental_units WHERE unit_id IS NOT NULL) GROUP BY unit_id
  UNION ALL
  SELECT 'maintenance.property_id', property_id, COUNT(*) FROM mt
  WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM rental_properties WHERE property_id IS NOT NULL) GROUP BY property_id
  UNION ALL
  SELECT 'occupancy_monthly.property_id', property_id, COUNT(*) FROM oc
  WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM rental_properties WHERE property_id IS NOT NULL) GROUP BY property_id),
repeats AS (
  SELECT 'rental_properties' AS relationship, property_id AS key_value, COUNT(*) AS n FROM pr GROUP BY property_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'rental_units', unit_id, COUNT(*) FROM un GROUP BY unit_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'tenants', tenant_id, COUNT(*) FROM te GROUP BY tenant_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'rent_roll', payment_id, COUNT(*) FROM rr GROUP BY payment_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'maintenance', ticket_id, COUNT(*) FROM mt GROUP BY ticket_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'occupancy_monthly', occ_id, COUNT(*) FROM oc GROUP BY occ_id HAVING COUNT(*) > 1),
multi AS (
  SELECT 'tenants.unit_id' AS relationship, unit_id AS key_value, COUNT(*) AS n FROM te
  WHERE status = 'Active' GROUP BY unit_id HAVING COUNT(*) > 1)
SELECT 'orphan' AS check_name, relationship, CAST(key_value AS BIGINT) AS key_value, CAST(n AS BIGINT) AS n FROM orphans
UNION ALL
SELECT 'repeated_key', relationship, CAST(key_value AS BIGINT), CAST(n AS BIGINT) FROM repeats
UNION ALL
SELECT 'multi_active_lease', relationship, CAST(key_value AS BIGINT), CAST(n AS BIGINT) FROM multi
