SELECT 'rental_properties' AS table_name, CAST((SELECT COUNT(*) FROM rental_properties) AS BIGINT) AS rows_in,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental_properties WHERE property_id IS NOT NULL) d) AS BIGINT) AS rows_published,
       CAST((SELECT COUNT(*) FROM rental_properties WHERE property_id IS NULL) AS BIGINT) AS rows_rejected,
       CAST((SELECT COUNT(*) FROM (SELECT property_id FROM (SELECT DISTINCT * FROM rental_properties WHERE property_id IS NOT NULL) d GROUP BY property_id HAVING COUNT(*) > 1) r) AS BIGINT) AS key_repeats
UNION ALL
SELECT 'rental_units' AS table_name, CAST((SELECT COUNT(*) FROM rental_units) AS BIGINT) AS rows_in,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental_units WHERE unit_id IS NOT NULL) d) AS BIGINT) AS rows_published,
       CAST((SELECT COUNT(*) FROM rental_units WHERE unit_id IS NULL) AS BIGINT) AS rows_rejected,
       CAST((SELECT COUNT(*) FROM (SELECT unit_id FROM (SELECT DISTINCT * FROM rental_units WHERE unit_id IS NOT NULL) d GROUP BY unit_id HAVING COUNT(*) > 1) r) AS BIGINT) AS key_repeats
UNION ALL
SELECT 'tenants' AS table_name, CAST((SELECT COUNT(*) FROM tenants) AS BIGINT) AS rows_in,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM tenants WHERE tenant_id IS NOT NULL) d) AS BIGINT) AS rows_published,
       CAST((SELECT COUNT(*) FROM tenants WHERE tenant_id IS NULL) AS BIGINT) AS rows_rejected,
       CAST((SELECT COUNT(*) FROM (SELECT tenant_id FROM (SELECT DISTINCT * FROM tenants WHERE tenant_id IS NOT NULL) d GROUP BY tenant_id HAVING COUNT(*) > 1) r) AS BIGINT) AS key_repeats
UNION ALL
SELECT 'rent_roll' AS table_name, CAST((SELECT COUNT(*) FROM rent_roll) AS BIGINT) AS rows_in,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rent_roll WHERE payment_id IS NOT NULL) d) AS BIGINT) AS rows_published,
       CAST((SELECT COUNT(*) FROM rent_roll WHERE payment_id IS NULL) AS BIGINT) AS rows_rejected,
       CAST((SELECT COUNT(*) FROM (SELECT payment_id FROM (SELECT DISTINCT * FROM rent_roll WHERE payment_id IS NOT NULL) d GROUP BY payment_id HAVING COUNT(*) > 1) r) AS BIGINT) AS key_repeats
UNION ALL
SELECT 'maintenance' AS table_name, CAST((SELECT COUNT(*) FROM maintenance) AS BIGINT) AS rows_in,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM maintenance WHERE ticket_id IS NOT NULL) d) AS BIGINT) AS rows_published,
       CAST((SELECT COUNT(*) FROM maintenance WHERE ticket_id IS NULL) AS BIGINT) AS rows_rejected,
       CAST((SELECT COUNT(*) FROM (SELECT ticket_id FROM (SELECT DISTINCT * FROM maintenance WHERE ticket_id IS NOT NULL) d GROUP BY ticket_id HAVING COUNT(*) > 1) r) AS BIGINT) AS key_repeats
UNION ALL
SELECT 'occupancy_monthly' AS table_name, CAST((SELECT COUNT(*) FROM occupancy_monthly) AS BIGINT) AS rows_in,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM occupancy_monthly WHERE occ_id IS NOT NULL) d) AS BIGINT) AS rows_published,
       CAST((SELECT COUNT(*) FROM occupancy_monthly WHERE occ_id IS NULL) AS BIGINT) AS rows_rejected,
       CAST((SELECT COUNT(*) FROM (SELECT occ_id FROM (SELECT DISTINCT * FROM occupancy_monthly WHERE occ_id IS NOT NULL) d GROUP BY occ_id HAVING COUNT(*) > 1) r) AS BIGINT) AS key_repeats
